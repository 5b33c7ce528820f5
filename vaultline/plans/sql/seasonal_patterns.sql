WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2023-07-01 23:59:59')
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(dayofweek(transaction_date) AS INTEGER) AS day_of_week, merchant_category,
       CASE WHEN month(transaction_date) IN (12, 1, 2) THEN 'Winter' WHEN month(transaction_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(transaction_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       count(*) AS txn_count, sum(abs(amount)) AS total_volume, avg(abs(amount)) AS avg_amount,
       count(*) FILTER (WHERE is_fraud) * 100.0 / count(*) AS fraud_rate
FROM t GROUP BY 1, 2, 3, 4, 5
