SELECT CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_group, count(*) AS customer_count, count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total,
       avg(customer_lifetime_value) AS avg_clv, avg(annual_income) AS avg_income, count(*) FILTER (WHERE is_active) AS active_count
FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c GROUP BY 1
