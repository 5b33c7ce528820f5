WITH c AS (SELECT CAST(DATE '2025-06-30' - last_login_date AS DOUBLE) AS x, churn_risk_score * 100 AS y
           FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL AND is_active
             AND churn_risk_score IS NOT NULL AND last_login_date IS NOT NULL)
SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(x, y) * corr(x, y) AS r2 FROM c
