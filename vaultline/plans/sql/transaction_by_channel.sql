WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL)
SELECT channel, count(*) AS transaction_count, count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total,
       sum(abs(amount)) AS total_volume, avg(abs(amount)) AS avg_amount,
       count(DISTINCT customer_id) AS unique_customers, count(*) FILTER (WHERE is_fraud) AS fraud_count
FROM t GROUP BY channel
