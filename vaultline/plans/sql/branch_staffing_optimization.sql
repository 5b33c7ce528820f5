WITH b AS (SELECT branch_id, branch_name, region, upper(trim(city)) AS city, upper(trim(state)) AS state
           FROM branch_locations WHERE branch_id IS NOT NULL),
p AS (SELECT upper(trim(location_city)) AS city, upper(trim(location_state)) AS state, count(*) AS total_transactions,
             count(*) FILTER (WHERE channel = 'Branch') AS branch_transactions FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x GROUP BY 1, 2),
v AS (SELECT count(*) AS visits FROM customer_interactions WHERE interaction_id IS NOT NULL
      AND interaction_type = 'Branch Visit' AND interaction_date >= TIMESTAMP '2025-04-01 00:00:00'),
j AS (SELECT b.branch_id, b.branch_name, b.region, coalesce(p.total_transactions, 0) AS total_transactions,
             coalesce(p.branch_transactions, 0) AS branch_transactions, v.visits AS branch_visits_90d,
             count(*) OVER () AS nb
      FROM b LEFT JOIN p ON b.city = p.city AND b.state = p.state, v),
s AS (SELECT *, CAST(CASE WHEN total_transactions >= 10000 THEN 15 WHEN total_transactions >= 5000 THEN 10
                     WHEN total_transactions >= 1000 THEN 6 ELSE 3 END AS INTEGER) AS current_staff_estimate,
             CAST(round(CAST(3 + branch_transactions / 500.0 + branch_visits_90d / 200.0 / nb AS DECIMAL(38, 8))) AS INTEGER) AS recommended_staff
      FROM j)
SELECT branch_id, branch_name, region, total_transactions, branch_transactions, branch_visits_90d, current_staff_estimate,
       recommended_staff, recommended_staff - current_staff_estimate AS staff_change,
       CAST((recommended_staff - current_staff_estimate) * 50000 AS DOUBLE) AS annual_cost_impact,
       CASE WHEN recommended_staff > current_staff_estimate THEN 'Hire Additional Staff'
            WHEN recommended_staff < current_staff_estimate THEN 'Optimize Staffing' ELSE 'Maintain Current Staffing' END AS staffing_recommendation
FROM s
