WITH c AS (SELECT * FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) x WHERE churn_risk_score >= 0.6 OR NOT is_active),
a AS (SELECT customer_id, count(*) AS accts, count(*) FILTER (WHERE close_date IS NOT NULL) AS closed FROM accounts
      WHERE account_id IS NOT NULL GROUP BY 1),
t AS (SELECT customer_id, count(*) AS n, avg(abs(amount)) AS size FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
i AS (SELECT customer_id, count(*) AS contacts, count(*) FILTER (WHERE sentiment_score < -0.2) AS neg,
             count(*) FILTER (WHERE NOT resolved) AS unres FROM customer_interactions
      WHERE interaction_id IS NOT NULL AND interaction_date >= TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1)
SELECT trim(c.customer_segment) AS customer_segment, count(*) AS at_risk_customers, avg(churn_risk_score) * 100 AS avg_churn_risk_pct,
       avg(DATE '2025-06-30' - last_login_date) AS avg_days_inactive, avg(coalesce(accts, 0)) AS avg_accounts,
       avg(coalesce(closed, 0)) AS avg_closed_accounts, avg(coalesce(n, 0)) AS avg_recent_transactions,
       avg(coalesce(size, 0)) AS avg_transaction_size, avg(coalesce(contacts, 0)) AS avg_support_contacts,
       avg(coalesce(neg, 0)) AS avg_negative_interactions, avg(coalesce(unres, 0)) AS avg_unresolved_issues,
       avg(customer_lifetime_value) AS avg_clv, sum(customer_lifetime_value) AS total_clv_at_risk
FROM c LEFT JOIN a USING (customer_id) LEFT JOIN t USING (customer_id) LEFT JOIN i USING (customer_id) GROUP BY 1
