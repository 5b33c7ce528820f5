WITH life AS (
  SELECT upper(trim(p.category)) AS product_category, coalesce(a.close_date <= DATE '2025-06-30', false) AS ended,
         age(CASE WHEN a.close_date <= DATE '2025-06-30' THEN a.close_date ELSE DATE '2025-06-30' END, a.open_date) AS lived,
         date_part('year', lived) * 12 + date_part('month', lived) AS month
  FROM accounts a JOIN products p USING (product_id)
  WHERE a.account_id IS NOT NULL AND a.open_date <= DATE '2025-06-30' AND NOT coalesce(a.close_date < a.open_date, false)),
ends AS (SELECT product_category, month, count(*) AS closed FROM life WHERE ended GROUP BY ALL),
risk AS (SELECT e.product_category, e.month, e.closed, count(*) AS at_risk
         FROM ends e JOIN life l ON l.product_category IS NOT DISTINCT FROM e.product_category AND l.month >= e.month GROUP BY ALL)
SELECT product_category, CAST(month AS INT) AS month, at_risk, closed, closed / at_risk AS hazard,
       product(1 - closed / at_risk) OVER (PARTITION BY product_category ORDER BY month) AS survival
FROM risk
