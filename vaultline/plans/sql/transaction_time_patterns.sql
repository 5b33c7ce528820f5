WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2015-06-30 23:59:59')
SELECT CAST(dayofweek(transaction_date) AS INTEGER) AS day_of_week, CAST(hour(transaction_date) AS INTEGER) AS hour, channel,
       merchant_category, count(*) AS txn_count, avg(abs(amount)) AS avg_amount, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (WHERE is_fraud) * 100.0 / count(*) AS fraud_rate,
       count(*) FILTER (WHERE abs(amount) > 10000) * 100.0 / count(*) AS high_value_rate,
       count(*) FILTER (WHERE is_international) * 100.0 / count(*) AS international_rate
FROM t GROUP BY 1, 2, 3, 4
