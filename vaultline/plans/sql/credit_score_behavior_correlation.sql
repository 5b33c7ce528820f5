WITH c AS (SELECT customer_id, customer_segment, annual_income, signup_date, CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850 ELSE credit_score END AS s FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) x WHERE is_active),
t AS (SELECT customer_id, count(*) AS n, avg(CAST(abs(amount) AS DOUBLE)) AS size, stddev_samp(CAST(abs(amount) AS DOUBLE)) AS vol
      FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
a AS (SELECT customer_id, count(*) FILTER (WHERE payment_due_date < DATE '2025-06-30' AND minimum_payment > 0) AS pd,
             avg(CASE WHEN credit_limit > 0 THEN abs(current_balance) / credit_limit * 100 END) AS util, sum(current_balance) AS bal
      FROM accounts WHERE account_id IS NOT NULL GROUP BY 1),
l AS (SELECT customer_id, count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE actual_date IS NULL) AS missed
      FROM loan_payments WHERE payment_id IS NOT NULL AND scheduled_date >= DATE '2024-06-30' AND scheduled_date < DATE '2025-06-30' GROUP BY 1)
SELECT CASE WHEN s >= 800 THEN 'Excellent' WHEN s >= 740 THEN 'Very Good' WHEN s >= 670 THEN 'Good' WHEN s >= 580 THEN 'Fair' ELSE 'Poor' END AS credit_score_band, CASE WHEN annual_income < 30000 THEN 'Low' WHEN annual_income < 75000 THEN 'Medium' WHEN annual_income < 150000 THEN 'High' ELSE 'Very High' END AS income_bracket, customer_segment, count(*) AS customer_count,
       avg(s) AS avg_credit_score, avg(annual_income) AS avg_annual_income, avg(coalesce(n, 0)) AS avg_transactions,
       avg(size) AS avg_transaction_size, avg(vol) AS avg_volatility, avg(util) AS avg_credit_utilization_pct,
       avg(bal) AS avg_total_balance, avg(coalesce(pd, 0)) AS avg_past_due_accounts, avg(coalesce(late, 0)) AS avg_late_payments,
       avg(coalesce(missed, 0)) AS avg_missed_payments, avg((date_part('year', age(DATE '2025-06-30', signup_date)) * 12 + date_part('month', age(DATE '2025-06-30', signup_date)))) AS avg_tenure_months
FROM c LEFT JOIN t USING (customer_id) LEFT JOIN a USING (customer_id) LEFT JOIN l USING (customer_id) GROUP BY 1, 2, 3
