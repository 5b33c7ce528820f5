WITH a AS (SELECT x.*, c.customer_segment, c.signup_date, c.churn_risk_score, upper(trim(p.category)) AS product_category, p.monthly_fee
           FROM accounts x JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON x.customer_id = c.customer_id JOIN products p ON x.product_id = p.product_id
           WHERE x.account_id IS NOT NULL AND x.close_date >= DATE '2025-01-01'),
t AS (SELECT account_id, count(*) AS n FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
i AS (SELECT customer_id, count(*) AS contacts, count(*) FILTER (WHERE sentiment_score < -0.2) AS neg FROM customer_interactions
      WHERE interaction_id IS NOT NULL AND interaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1)
SELECT product_category, customer_segment,
       CASE WHEN churn_risk_score >= 0.6 THEN 'High Risk' WHEN churn_risk_score >= 0.4 THEN 'Medium Risk' ELSE 'Low Risk' END AS churn_band,
       count(*) AS closed_accounts, avg((date_part('year', age(close_date, open_date)) * 12 + date_part('month', age(close_date, open_date)))) AS avg_account_age_months,
       avg((date_part('year', age(DATE '2025-06-30', signup_date)) * 12 + date_part('month', age(DATE '2025-06-30', signup_date)))) AS avg_customer_tenure_months, avg(coalesce(n, 0)) AS avg_transactions_90d,
       avg(coalesce(contacts, 0)) AS avg_service_contacts, avg(coalesce(neg, 0)) AS avg_negative_interactions,
       avg(monthly_fee) AS avg_monthly_fee, count(*) FILTER (WHERE current_balance = 0) AS zero_balance_closures,
       count(*) FILTER (WHERE current_balance < 0) AS negative_balance_closures
FROM a LEFT JOIN t USING (account_id) LEFT JOIN i USING (customer_id) GROUP BY 1, 2, 3
