WITH l AS (SELECT account_id, count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE actual_date IS NULL) AS missed,
                  sum(late_fee) AS fees FROM loan_payments WHERE payment_id IS NOT NULL AND scheduled_date < DATE '2025-06-30' GROUP BY 1),
j AS (SELECT l.*, c.customer_segment, CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END AS s,
             CASE WHEN a.credit_limit > 0 THEN abs(a.current_balance) / a.credit_limit * 100 END AS util,
             coalesce(a.payment_due_date < DATE '2025-06-30' AND a.minimum_payment > 0, false) AS pd,
             CASE WHEN missed > 0 THEN 'Has Missed Payments' WHEN late > 3 THEN 'Frequently Late' WHEN late >= 1 THEN 'Occasionally Late'
                  ELSE 'Always On Time' END AS payment_class
      FROM l JOIN (SELECT * FROM accounts WHERE account_id IS NOT NULL) a ON l.account_id = a.account_id
      JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON a.customer_id = c.customer_id),
b AS (SELECT customer_segment, avg(s) AS bs, avg(util) AS bu, avg(fees) AS bf FROM j WHERE payment_class = 'Always On Time' GROUP BY 1),
g AS (SELECT payment_class, CASE WHEN s >= 800 THEN 'Excellent' WHEN s >= 740 THEN 'Very Good' WHEN s >= 670 THEN 'Good' WHEN s >= 580 THEN 'Fair' ELSE 'Poor' END AS credit_score_band, customer_segment, count(*) AS loan_count, avg(late) AS avg_late,
             avg(fees) AS avg_fees, coalesce(avg(util), 0) AS avg_util, avg(s) AS avg_score,
             count(*) FILTER (WHERE pd) * 100.0 / count(*) AS past_due_pct FROM j GROUP BY 1, 2, 3)
SELECT g.*, avg_score - bs AS score_effect, avg_util - coalesce(bu, 0) AS util_effect, avg_fees - bf AS fee_effect
FROM g LEFT JOIN b USING (customer_segment)
