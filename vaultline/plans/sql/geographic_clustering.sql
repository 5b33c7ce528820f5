WITH c AS (SELECT customer_id, upper(trim(state)) AS state, upper(trim(city)) AS city, CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850 ELSE credit_score END AS s, annual_income,
                  customer_lifetime_value, customer_segment, churn_risk_score FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) x),
t AS (SELECT customer_id, count(*) AS n, sum(abs(amount)) AS v FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
a AS (SELECT customer_id, count(*) AS na, sum(current_balance) AS bal FROM accounts
      WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' GROUP BY 1),
g AS (SELECT state, city, count(*) AS customer_count, avg(s) AS avg_credit_score, avg(annual_income) AS avg_income,
             avg(customer_lifetime_value) AS avg_clv,
             count(*) FILTER (WHERE customer_segment = 'Premium') * 100.0 / count(*) AS premium_pct,
             count(*) FILTER (WHERE customer_segment = 'Affluent') * 100.0 / count(*) AS affluent_pct,
             coalesce(sum(n), 0) AS txns_90d, coalesce(sum(v), 0) AS volume_90d, coalesce(sum(na), 0) AS total_accounts,
             coalesce(sum(bal), 0) AS total_balance, avg(churn_risk_score) * 100 AS avg_churn_pct
      FROM c LEFT JOIN t USING (customer_id) LEFT JOIN a USING (customer_id) GROUP BY 1, 2)
SELECT state, city, customer_count, avg_credit_score, avg_income, avg_clv, premium_pct, affluent_pct, txns_90d, volume_90d,
       coalesce(volume_90d / nullif(txns_90d, 0), 0) AS avg_txn_amount, total_accounts, total_balance,
       coalesce(total_balance / nullif(total_accounts, 0), 0) AS avg_balance_per_account, avg_churn_pct
FROM g ORDER BY customer_count DESC, state NULLS LAST, city NULLS LAST LIMIT 100
