WITH c AS (SELECT customer_segment,
                  CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
                       WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
                       WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_group,
                  (date_part('year', age(DATE '2025-06-30', signup_date)) * 12 + date_part('month', age(DATE '2025-06-30', signup_date))) AS tenure, is_active
           FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL),
g AS (SELECT customer_segment, age_group,
             CASE WHEN tenure < 6 THEN '0-6m' WHEN tenure < 12 THEN '6-12m' WHEN tenure < 24 THEN '12-24m' ELSE '24m+' END AS tenure_band,
             count(*) AS n, count(*) FILTER (WHERE NOT is_active) AS churned
      FROM c GROUP BY 1, 2, 3 HAVING count(*) >= 30)
SELECT *, churned * 100.0 / n AS churn_rate, sqrt((churned * 1.0 / n) * (1 - churned * 1.0 / n) / n) * 100 AS std_error,
       greatest(0, churned * 100.0 / n - 1.96 * sqrt((churned * 1.0 / n) * (1 - churned * 1.0 / n) / n) * 100) AS ci_lower,
       least(100, churned * 100.0 / n + 1.96 * sqrt((churned * 1.0 / n) * (1 - churned * 1.0 / n) / n) * 100) AS ci_upper
FROM g
