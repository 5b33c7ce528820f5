SELECT customer_id, strftime(transaction_date, '%Y-%m') AS year_month, count(*) AS txn_count, sum(abs(amount)) AS total_volume,
       avg(abs(amount)) AS avg_amount, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       sum(CASE WHEN is_fraud THEN abs(amount) ELSE 0 END) AS fraud_amount,
       count(*) FILTER (WHERE is_fraud) * 100.0 / count(*) AS fraud_rate, count(DISTINCT merchant_id) AS distinct_merchants,
       count(DISTINCT merchant_category) AS distinct_categories, count(*) FILTER (WHERE is_international) AS international_count
FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) t WHERE transaction_date <= TIMESTAMP '2025-06-30 23:59:59' GROUP BY 1, 2
