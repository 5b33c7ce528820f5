WITH d AS (SELECT account_id, count(*) AS txn_count, sum(amount) AS net_amount, count(*) FILTER (WHERE amount < 0) AS debit_count,
                  count(*) FILTER (WHERE amount >= 0) AS credit_count
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) t WHERE CAST(transaction_date AS DATE) = DATE '2025-06-30' GROUP BY 1)
SELECT a.account_id, DATE '2025-06-30' AS snapshot_date, a.current_balance, a.available_balance, a.account_status,
       coalesce(d.txn_count, 0) AS txn_count, coalesce(d.net_amount, 0) AS net_amount, coalesce(d.debit_count, 0) AS debit_count,
       coalesce(d.credit_count, 0) AS credit_count
FROM accounts a LEFT JOIN d USING (account_id) WHERE a.account_id IS NOT NULL
