SELECT upper(trim(state)) AS state, upper(trim(city)) AS city, count(*) AS customer_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total, avg(customer_lifetime_value) AS avg_clv,
       avg(annual_income) AS avg_income, count(*) FILTER (WHERE is_active) AS active_count
FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c GROUP BY 1, 2
