WITH t AS (SELECT customer_id, count(*) AS txns, round(avg(abs(amount)), 2) AS size, count(DISTINCT merchant_category) AS cats,
                  count(*) FILTER (WHERE channel = 'Mobile') AS mobile, count(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) AS wknd
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
a AS (SELECT customer_id, count(*) AS accts, sum(current_balance) AS bal FROM accounts
      WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' GROUP BY 1),
i AS (SELECT customer_id, count(*) AS contacts, avg(satisfaction_rating) AS sat FROM customer_interactions
      WHERE interaction_id IS NOT NULL AND interaction_date >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1),
c AS (SELECT customer_segment, CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_group, CASE WHEN annual_income < 30000 THEN 'Low' WHEN annual_income < 75000 THEN 'Medium' WHEN annual_income < 150000 THEN 'High' ELSE 'Very High' END AS income_bracket, coalesce(txns, 0) AS txns, size,
             coalesce(cats, 0) AS cats, coalesce(accts, 0) AS accts, bal, coalesce(mobile, 0) AS mobile, coalesce(wknd, 0) AS wknd,
             coalesce(contacts, 0) AS contacts, coalesce(sat, 0) AS sat
      FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) x LEFT JOIN t USING (customer_id) LEFT JOIN a USING (customer_id) LEFT JOIN i USING (customer_id) WHERE is_active),
g AS (SELECT customer_segment, age_group, income_bracket, count(*) AS customer_count, avg(txns) AS T, avg(size) AS avg_transaction_size,
             avg(cats) AS avg_unique_categories, avg(accts) AS A, avg(bal) AS avg_total_balance, avg(mobile) AS mob, avg(wknd) AS wk,
             avg(contacts) AS avg_service_contacts, avg(sat) AS S FROM c GROUP BY 1, 2, 3)
SELECT customer_segment, age_group, income_bracket, customer_count, T AS avg_transactions_90d, avg_transaction_size,
       avg_unique_categories, A AS avg_accounts, avg_total_balance, mob * 100.0 / nullif(T, 0) AS mobile_usage_pct,
       wk * 100.0 / nullif(T, 0) AS weekend_activity_pct, avg_service_contacts, S AS avg_satisfaction,
       (0.3 * T + 10 * A + 5 * S) / 3 AS engagement_score
FROM g
