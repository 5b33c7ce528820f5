WITH a AS (SELECT * FROM accounts WHERE account_id IS NOT NULL),
t AS (SELECT account_id, count(*) AS n, sum(amount) AS net FROM (SELECT DISTINCT * FROM bank_transactions)
      WHERE CAST(transaction_date AS DATE) = DATE '2025-06-30' GROUP BY 1)
SELECT DATE '2025-06-30' AS snapshot_date, count(*) AS account_count, count(*) FILTER (WHERE account_status = 'Active') AS active_count,
       count(close_date) AS closed_count, count(*) FILTER (WHERE account_status = 'Dormant') AS dormant_count,
       count(*) FILTER (WHERE payment_due_date < DATE '2025-06-30' AND minimum_payment > 0) AS past_due_count,
       count(*) FILTER (WHERE credit_limit > 0 AND abs(current_balance) > 0.9 * credit_limit) AS near_limit_count,
       sum(current_balance) AS total_balance, coalesce(sum(t.n), 0) AS txn_count, coalesce(sum(t.net), 0) AS net_amount
FROM a LEFT JOIN t USING (account_id)
