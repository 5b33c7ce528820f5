WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL),
w AS (SELECT t.*, time_bucket(INTERVAL 5 MINUTE, transaction_date) - (k * INTERVAL 5 MINUTE) AS window_start
      FROM t, range(3) r(k))
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS txn_count, sum(abs(amount)) AS volume,
       count(*) FILTER (WHERE is_fraud) AS fraud_count, count(*) FILTER (WHERE decline_reason IS NOT NULL) AS declined_count,
       count(*) FILTER (WHERE channel = 'Mobile') AS mobile_count, count(*) FILTER (WHERE channel = 'Online') AS online_count,
       count(*) FILTER (WHERE channel = 'ATM') AS atm_count, count(*) FILTER (WHERE channel = 'Branch') AS branch_count,
       count(*) FILTER (WHERE channel = 'POS') AS pos_count
FROM w GROUP BY window_start
