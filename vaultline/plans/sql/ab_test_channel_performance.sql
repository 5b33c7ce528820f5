WITH t AS (SELECT *, CAST(abs(amount) AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y WHERE transaction_date >= TIMESTAMP '2025-04-01 23:59:59'),
g AS (SELECT channel, count(*) AS n, avg(x) AS avg_amount, stddev_samp(x) AS std_amount, count(*) FILTER (WHERE is_fraud) AS f,
             count(*) FILTER (WHERE decline_reason IS NOT NULL) AS dcl, avg(processing_time_ms) AS avg_processing_ms,
             count(DISTINCT customer_id) AS cust FROM t GROUP BY 1)
SELECT channel, n, avg_amount, std_amount, avg_amount - 1.96 * std_amount / sqrt(n) AS ci_lower, avg_amount + 1.96 * std_amount / sqrt(n) AS ci_upper,
       f * 100.0 / n AS fraud_rate, 1.96 * sqrt((f * 1.0 / n) * (1 - f * 1.0 / n) / n) * 100 AS fraud_rate_margin,
       dcl * 100.0 / n AS decline_rate, avg_processing_ms, n * 1.0 / cust AS txns_per_customer
FROM g
