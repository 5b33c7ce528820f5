WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL)
SELECT count(*) AS total_transactions, sum(abs(amount)) AS total_volume, avg(abs(amount)) AS avg_amount,
       count(*) FILTER (WHERE amount < 0) AS debit_count, count(*) FILTER (WHERE amount >= 0) AS credit_count,
       count(*) FILTER (WHERE channel = 'Online') AS online_count, count(*) FILTER (WHERE channel = 'Mobile') AS mobile_count,
       count(*) FILTER (WHERE channel = 'ATM') AS atm_count, count(*) FILTER (WHERE channel = 'Branch') AS branch_count,
       count(*) FILTER (WHERE is_fraud) AS fraud_count, sum(CASE WHEN is_fraud THEN abs(amount) ELSE 0 END) AS fraud_amount,
       count(*) FILTER (WHERE is_fraud) * 100.0 / nullif(count(*), 0) AS fraud_rate,
       count(*) FILTER (WHERE abs(amount) > 10000) AS high_value_count,
       count(*) FILTER (WHERE is_international) AS international_count
FROM t
