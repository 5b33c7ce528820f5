WITH a AS (SELECT x.*, c.employment_status, CASE WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 800 THEN 'Excellent' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 740 THEN 'Very Good' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 670 THEN 'Good' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 580 THEN 'Fair' ELSE 'Poor' END AS credit_score_band, CASE WHEN c.annual_income < 30000 THEN 'Low' WHEN c.annual_income < 75000 THEN 'Medium' WHEN c.annual_income < 150000 THEN 'High' ELSE 'Very High' END AS income_bracket,
                  CASE WHEN debt_to_income_ratio < 0.20 THEN 'Excellent' WHEN debt_to_income_ratio < 0.36 THEN 'Good'
                       WHEN debt_to_income_ratio < 0.43 THEN 'Fair' ELSE 'Poor' END AS dti_band
           FROM credit_applications x JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON x.customer_id = c.customer_id
           WHERE x.application_id IS NOT NULL AND x.application_date >= TIMESTAMP '2024-06-30 00:00:00'),
g AS (SELECT credit_score_band, income_bracket, employment_status, dti_band, count(*) AS n,
             count(*) FILTER (WHERE decision = 'Approved') AS approved FROM a GROUP BY 1, 2, 3, 4 HAVING count(*) >= 50),
r AS (SELECT *, CAST(round(CAST(approved * 100.0 / n AS DECIMAL(38, 8)), 2) AS DOUBLE) AS approval_rate_pct,
             CAST(round(CAST(sqrt((approved * 1.0 / n) * (1 - approved * 1.0 / n) / n) * 100 AS DECIMAL(38, 8)), 2) AS DOUBLE) AS se_pct FROM g)
SELECT *, CAST(round(CAST(greatest(0, approval_rate_pct - 1.96 * se_pct) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS ci_lower,
       CAST(round(CAST(least(100, approval_rate_pct + 1.96 * se_pct) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS ci_upper,
       CAST(round(CAST(approval_rate_pct / nullif(100 - approval_rate_pct, 0) AS DECIMAL(38, 8)), 3) AS DOUBLE) AS approval_odds
FROM r
