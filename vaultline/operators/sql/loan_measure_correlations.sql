WITH l AS (SELECT account_id, count(*) FILTER (WHERE is_late) AS late_count, count(*) FILTER (WHERE actual_date IS NULL) AS missed_count,
                  max(days_late) AS max_days_late, arg_max(outstanding_balance, scheduled_date) AS outstanding_balance,
                  arg_max(customer_id, scheduled_date) AS customer_id
           FROM loan_payments WHERE payment_id IS NOT NULL AND scheduled_date < DATE '2025-06-30' GROUP BY 1),
m AS (SELECT CAST(CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END AS DOUBLE) AS credit_score,
             CAST(late_count AS DOUBLE) AS late_count, CAST(missed_count AS DOUBLE) AS missed_count,
             CAST(max_days_late AS DOUBLE) AS max_days_late, CAST(outstanding_balance AS DOUBLE) AS outstanding_balance
      FROM l LEFT JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL) c ON l.customer_id = c.customer_id),
u AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM m) ON credit_score, late_count, missed_count, max_days_late, outstanding_balance
      INTO NAME measure VALUE v)
SELECT a.measure AS measure_a, b.measure AS measure_b,
       CASE WHEN count(*) >= 2 AND var_samp(a.v) > 0 AND var_samp(b.v) > 0 THEN corr(a.v, b.v) END AS correlation, count(*) AS n_loans
FROM u a JOIN u b ON a.rid = b.rid AND a.measure <> b.measure GROUP BY 1, 2
