WITH t AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
a AS (SELECT customer_id, sum(current_balance) AS bal FROM accounts WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' GROUP BY 1),
c AS (SELECT customer_segment, CAST(customer_lifetime_value AS DOUBLE) AS clv, CAST(annual_income AS DOUBLE) AS inc, CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850 ELSE credit_score END AS s,
             CAST(coalesce(n, 0) AS DOUBLE) AS txns, CAST(coalesce(bal, 0) AS DOUBLE) AS bal, churn_risk_score AS ch
      FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) x LEFT JOIN t USING (customer_id) LEFT JOIN a USING (customer_id) WHERE is_active)
SELECT customer_segment, count(*) AS sample_size, avg(clv) AS mean_clv, stddev_samp(clv) AS stddev_clv,
       quantile_cont(clv, 0.25) AS q1_clv, quantile_cont(clv, 0.5) AS median_clv, quantile_cont(clv, 0.75) AS q3_clv,
       avg(clv) - 1.96 * stddev_samp(clv) / sqrt(count(*)) AS clv_ci_lower, avg(clv) + 1.96 * stddev_samp(clv) / sqrt(count(*)) AS clv_ci_upper,
       avg(inc) AS mean_income, stddev_samp(inc) AS stddev_income, quantile_cont(inc, 0.5) AS median_income,
       avg(s) AS mean_credit_score, stddev_samp(s) AS stddev_credit_score, avg(txns) AS mean_transactions,
       stddev_samp(txns) AS stddev_transactions, avg(bal) AS mean_balance, stddev_samp(bal) AS stddev_balance,
       avg(ch) * 100 AS mean_churn_risk_pct, stddev_samp(ch) * 100 AS stddev_churn_risk_pct
FROM c GROUP BY 1
