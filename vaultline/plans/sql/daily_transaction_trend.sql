WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date <= TIMESTAMP '2025-06-30 23:59:59')
SELECT CAST(transaction_date AS DATE) AS txn_date, count(*) AS transaction_count, sum(abs(amount)) AS total_volume,
       avg(abs(amount)) AS avg_amount, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (WHERE is_fraud) AS fraud_count
FROM t GROUP BY 1 ORDER BY 1 DESC LIMIT 365
