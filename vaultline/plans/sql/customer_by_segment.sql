WITH c AS (SELECT *, CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850 ELSE credit_score END AS score
           FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL)
SELECT trim(customer_segment) AS customer_segment, count(*) AS customer_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total, avg(customer_lifetime_value) AS avg_clv,
       avg(annual_income) AS avg_income, avg(score) AS avg_credit_score,
       avg((date_part('year', age(DATE '2025-06-30', signup_date)) * 12 + date_part('month', age(DATE '2025-06-30', signup_date)))) AS avg_tenure_months
FROM c GROUP BY 1
