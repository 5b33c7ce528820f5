WITH a AS (SELECT x.*, c.employment_status, CASE WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 800 THEN 'Excellent' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 740 THEN 'Very Good' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 670 THEN 'Good' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 580 THEN 'Fair' ELSE 'Poor' END AS credit_score_band, CASE WHEN c.annual_income < 30000 THEN 'Low' WHEN c.annual_income < 75000 THEN 'Medium' WHEN c.annual_income < 150000 THEN 'High' ELSE 'Very High' END AS income_bracket,
                  p.product_name,
                  CASE WHEN debt_to_income_ratio < 0.20 THEN 'Excellent' WHEN debt_to_income_ratio < 0.36 THEN 'Good'
                       WHEN debt_to_income_ratio < 0.43 THEN 'Fair' ELSE 'Poor' END AS dti_band
           FROM credit_applications x JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON x.customer_id = c.customer_id JOIN products p ON x.product_id = p.product_id
           WHERE x.application_id IS NOT NULL AND x.application_date >= TIMESTAMP '2024-06-30 00:00:00')
SELECT decision, risk_grade, dti_band, credit_score_band, income_bracket, employment_status, product_name, count(*) AS application_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_applications, avg(requested_amount) AS avg_requested_amount,
       avg(credit_score_at_application) AS avg_credit_score, avg(debt_to_income_ratio * 100) AS avg_dti_pct,
       avg(annual_income) AS avg_annual_income, avg(approval_probability_score * 100) AS avg_approval_probability_pct,
       count(*) FILTER (WHERE decision = 'Approved') AS approved_count,
       count(*) FILTER (WHERE decision = 'Approved') * 100.0 / count(*) AS approval_rate_pct,
       avg(approved_amount) FILTER (WHERE decision = 'Approved') AS avg_approved_amount
FROM a GROUP BY 1, 2, 3, 4, 5, 6, 7
