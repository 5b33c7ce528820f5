WITH spent AS (
  SELECT customer_id, sum(a) AS spent FROM (
    SELECT DISTINCT transaction_id, customer_id, abs(amount) AS a FROM bank_transactions
    WHERE account_id IS NOT NULL AND trim(transaction_type) = 'Purchase'
      AND transaction_date BETWEEN TIMESTAMP '2024-06-30' AND TIMESTAMP '2025-06-30 23:59:59') GROUP BY 1),
v AS (
  SELECT c.customer_id, trim(c.customer_segment) AS customer_segment, c.churn_risk_score AS r,
         coalesce(((spent * 100)::HUGEINT * ((2025 - year(signup_date)) * 12 + 6 - month(signup_date) - (day(signup_date) > 30)::INT) * 2 + 12) // 24, 0)::DECIMAL(30, 0)
           * 0.01::DECIMAL(3, 2) AS lifetime_value
  FROM customers c LEFT JOIN spent USING (customer_id) WHERE c.customer_id IS NOT NULL AND email IS NOT NULL)
SELECT customer_id, customer_segment, lifetime_value,
       percent_rank() OVER (PARTITION BY customer_segment ORDER BY lifetime_value) AS value_percentile,
       CASE WHEN r >= 0.7 THEN 'High Risk' WHEN r >= 0.4 THEN 'Medium Risk' WHEN r >= 0.2 THEN 'Low Risk'
            ELSE 'Very Low Risk' END AS risk_band,
       '$' || regexp_replace(format('{:,.2f}', lifetime_value::DOUBLE), '^0[.]', '.') AS value_text
FROM v
