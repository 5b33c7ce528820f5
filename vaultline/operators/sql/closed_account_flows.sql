WITH a AS (SELECT c.customer_segment, upper(trim(p.category)) AS category,
                  CASE WHEN c.churn_risk_score >= 0.6 THEN 'High Risk' WHEN c.churn_risk_score >= 0.4 THEN 'Medium Risk' ELSE 'Low Risk' END AS churn_band
           FROM accounts x JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL) c ON x.customer_id = c.customer_id
           JOIN products p ON x.product_id = p.product_id
           WHERE x.account_id IS NOT NULL AND x.close_date >= DATE '2025-01-01' AND x.close_date <= DATE '2025-06-30')
SELECT 1 AS stage, customer_segment AS source, category AS target, count(*) AS value FROM a GROUP BY 1, 2, 3
UNION ALL
SELECT 2, category, churn_band, count(*) FROM a GROUP BY 1, 2, 3
