WITH s AS (WITH p AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY scheduled_date DESC, payment_id DESC) AS rn
           FROM loan_payments WHERE payment_id IS NOT NULL AND scheduled_date < DATE '2025-06-30'),
l AS (SELECT account_id, count(*) AS payment_count, count(*) FILTER (WHERE is_late) AS late_count,
             count(*) FILTER (WHERE is_late AND rn <= 6) AS recent_late,
             count(*) FILTER (WHERE actual_date IS NULL) AS missed_count, max(days_late) AS max_days_late,
             arg_max(customer_id, scheduled_date) AS customer_id
      FROM p GROUP BY account_id HAVING count(*) >= 3),
j AS (SELECT l.*, a.interest_rate * 100 AS r, CASE WHEN c.credit_score < 300 THEN 300 WHEN c.credit_score > 850 THEN 850 ELSE c.credit_score END AS s
      FROM l LEFT JOIN (SELECT * FROM accounts WHERE account_id IS NOT NULL) a ON a.account_id = l.account_id
      LEFT JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL) c ON c.customer_id = l.customer_id),
sc AS (SELECT *, CAST(least(greatest(
        CASE WHEN s < 580 THEN 40 WHEN s < 670 THEN 25 WHEN s < 740 THEN 12 ELSE 5 END
        + CASE WHEN late_count = 0 THEN 0 WHEN late_count <= 2 THEN 15 WHEN late_count <= 5 THEN 30 ELSE 45 END
        + 8 * recent_late + 12 * missed_count
        + CASE WHEN max_days_late > 90 THEN 25 WHEN max_days_late > 60 THEN 18 WHEN max_days_late > 30 THEN 10 ELSE 0 END
        + CASE WHEN r > 15 THEN 10 WHEN r > 10 THEN 5 ELSE 0 END, 0), 100) AS DOUBLE) AS default_score FROM j)
SELECT account_id, customer_id, payment_count, late_count, missed_count, max_days_late, default_score,
       CASE WHEN default_score >= 70 THEN 'Critical' WHEN default_score >= 50 THEN 'High'
            WHEN default_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_band
FROM sc),
b AS (SELECT account_id, arg_max(outstanding_balance, scheduled_date) AS balance FROM loan_payments
      WHERE payment_id IS NOT NULL AND scheduled_date < DATE '2025-06-30' GROUP BY 1),
j AS (SELECT s.default_score, b.balance FROM s JOIN b USING (account_id)),
m AS (SELECT median(default_score) AS ms, median(balance) AS mb FROM j)
SELECT CASE WHEN default_score >= ms AND balance >= mb THEN 'High Risk / High Exposure'
            WHEN default_score >= ms THEN 'High Risk / Low Exposure'
            WHEN balance >= mb THEN 'Low Risk / High Exposure' ELSE 'Low Risk / Low Exposure' END AS quadrant,
       count(*) AS loan_count, sum(balance) AS total_balance, avg(default_score) AS avg_score
FROM j, m GROUP BY 1
