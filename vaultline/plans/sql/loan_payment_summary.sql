WITH p AS (SELECT * FROM loan_payments WHERE payment_id IS NOT NULL AND scheduled_date < DATE '2025-06-30')
SELECT count(*) AS total_payments, count(*) FILTER (WHERE actual_amount >= scheduled_amount) AS full_payments,
       count(*) FILTER (WHERE is_late) AS late_payments, count(*) FILTER (WHERE actual_date IS NULL) AS missed_payments,
       sum(scheduled_amount) AS total_scheduled, sum(actual_amount) AS total_paid, sum(late_fee) AS total_late_fees,
       sum(outstanding_balance) AS total_outstanding,
       count(*) FILTER (WHERE is_late) * 100.0 / nullif(count(*), 0) AS late_rate,
       count(*) FILTER (WHERE actual_date IS NULL) * 100.0 / nullif(count(*), 0) AS missed_rate
FROM p
