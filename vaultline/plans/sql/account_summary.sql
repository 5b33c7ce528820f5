WITH a AS (SELECT *, trim(account_status) = 'Active' AS active FROM accounts WHERE account_id IS NOT NULL)
SELECT count(*) AS total_accounts, count(*) FILTER (WHERE active) AS active_accounts,
       count(*) FILTER (WHERE trim(account_status) = 'Dormant') AS dormant_accounts,
       count(*) FILTER (WHERE close_date IS NOT NULL) AS closed_accounts,
       sum(CASE WHEN active THEN current_balance ELSE 0 END) AS total_active_balance,
       avg(current_balance) FILTER (WHERE active) AS avg_active_balance,
       sum(CASE WHEN active AND credit_limit IS NOT NULL THEN credit_limit ELSE 0 END) AS total_credit_limit,
       avg(abs(current_balance) / credit_limit * 100) FILTER (WHERE active AND credit_limit > 0) AS avg_utilization_pct,
       avg((date_part('year', age(coalesce(close_date, DATE '2025-06-30'), open_date)) * 12 + date_part('month', age(coalesce(close_date, DATE '2025-06-30'), open_date)))) FILTER (WHERE active) AS avg_account_age_months,
       count(*) FILTER (WHERE payment_due_date < DATE '2025-06-30' AND minimum_payment > 0) AS past_due_accounts,
       count(*) FILTER (WHERE payment_due_date < DATE '2025-06-30' AND minimum_payment > 0) * 100.0
         / nullif(count(*) FILTER (WHERE active), 0) AS past_due_rate
FROM a
