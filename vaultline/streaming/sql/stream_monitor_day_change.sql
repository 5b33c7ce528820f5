WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, transaction_date) - (k * INTERVAL 5 MINUTE) AS window_start, count(*) AS n, sum(abs(amount)) AS v,
             count(*) FILTER (WHERE is_fraud) AS fraud, count(*) FILTER (WHERE decline_reason IS NOT NULL) AS declined
      FROM t, range(3) r(k) GROUP BY 1)
SELECT w.window_start, w.n AS txn_count, w.v AS volume, 100.0 * w.fraud / w.n AS fraud_rate_pct, 100.0 * w.declined / w.n AS declined_rate_pct,
       coalesce(b.n, 0) AS day_before_count, coalesce(b.v, 0) AS day_before_volume, 100.0 * (w.n - b.n) / b.n AS change_pct
FROM w LEFT JOIN w b ON b.window_start = w.window_start - INTERVAL 1 DAY
