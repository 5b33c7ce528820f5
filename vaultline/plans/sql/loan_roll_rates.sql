WITH due AS (
  SELECT *, CASE WHEN actual_date IS NULL THEN 'Missed' WHEN late <= 0 THEN 'Current' WHEN late <= 30 THEN '1-30 Days'
                 WHEN late <= 60 THEN '31-60 Days' WHEN late <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS from_bucket
  FROM (SELECT *, coalesce(days_late, actual_date - scheduled_date) AS late FROM loan_payments WHERE scheduled_date < DATE '2025-06-30')),
moves AS (SELECT from_bucket, lead(from_bucket) OVER (PARTITION BY account_id ORDER BY scheduled_date, payment_id) AS to_bucket, outstanding_balance FROM due)
SELECT from_bucket, to_bucket, count(*) AS transitions, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS roll_rate_pct,
       sum(outstanding_balance) AS outstanding
FROM moves WHERE to_bucket IS NOT NULL GROUP BY from_bucket, to_bucket
