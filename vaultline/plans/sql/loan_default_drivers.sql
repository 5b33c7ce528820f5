WITH l AS (SELECT account_id, count(*) AS payments, count(*) FILTER (WHERE is_late) AS late,
                  count(*) FILTER (WHERE actual_date IS NULL) AS missed, avg(days_late) AS dl, sum(late_fee) AS fees,
                  avg(outstanding_balance) AS outstanding
           FROM loan_payments WHERE payment_id IS NOT NULL AND scheduled_date < DATE '2025-06-30' GROUP BY 1),
j AS (SELECT l.*, c.customer_segment, c.employment_status, CASE WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 800 THEN 'Excellent' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 740 THEN 'Very Good' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 670 THEN 'Good' WHEN CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END >= 580 THEN 'Fair' ELSE 'Poor' END AS credit_score_band,
             CASE WHEN c.annual_income < 30000 THEN 'Low' WHEN c.annual_income < 75000 THEN 'Medium' WHEN c.annual_income < 150000 THEN 'High' ELSE 'Very High' END AS income_bracket
      FROM l JOIN (SELECT * FROM accounts WHERE account_id IS NOT NULL) a ON l.account_id = a.account_id
      JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON a.customer_id = c.customer_id JOIN products p ON a.product_id = p.product_id)
SELECT customer_segment, credit_score_band, income_bracket, employment_status,
       CASE WHEN missed > 0 THEN 'High Risk' WHEN late > 3 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       count(*) AS loan_count, avg(round(CAST(late * 100.0 / payments AS DECIMAL(38, 8)), 2)) AS avg_late_payment_rate,
       avg(round(CAST(dl AS DECIMAL(38, 8)), 1)) AS avg_days_late, avg(fees) AS avg_late_fees,
       avg(round(CAST(outstanding AS DECIMAL(38, 8)), 2)) AS avg_outstanding,
       count(*) FILTER (WHERE late > 0) AS loans_with_late, count(*) FILTER (WHERE missed > 0) AS loans_with_missed
FROM j GROUP BY 1, 2, 3, 4, 5
