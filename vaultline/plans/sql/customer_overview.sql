WITH c AS (SELECT *, CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850 ELSE credit_score END AS score
           FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE trim(customer_segment) = 'Mass Market') AS mass_market,
       count(*) FILTER (WHERE trim(customer_segment) = 'Affluent') AS affluent,
       count(*) FILTER (WHERE trim(customer_segment) = 'Premium') AS premium,
       count(*) FILTER (WHERE trim(customer_segment) = 'Business') AS business,
       count(*) FILTER (WHERE churn_risk_score >= 0.6) AS high_churn_customers,
       sum(customer_lifetime_value) AS total_clv, avg(customer_lifetime_value) AS avg_clv, avg(annual_income) AS avg_income,
       avg(score) AS avg_credit_score, avg(churn_risk_score) AS avg_churn_score,
       avg((date_part('year', age(DATE '2025-06-30', signup_date)) * 12 + date_part('month', age(DATE '2025-06-30', signup_date)))) AS avg_tenure_months
FROM c
