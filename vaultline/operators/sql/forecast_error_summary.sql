WITH f AS (WITH d AS (SELECT CAST(transaction_date AS DATE) AS txn_date, count(*) AS actual_count FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x
           WHERE transaction_date >= TIMESTAMP '2024-06-30 00:00:00' AND transaction_date <= TIMESTAMP '2025-06-30 23:59:59' GROUP BY 1),
w AS (SELECT *, avg(actual_count) OVER (ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
             avg(actual_count) OVER (ORDER BY txn_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
             stddev_samp(actual_count) OVER (ORDER BY txn_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd30 FROM d),
f AS (SELECT *, CAST(round(CAST(ma30 + 0.3 * (ma7 - ma30) AS DECIMAL(38, 8))) AS BIGINT) AS forecast FROM w)
SELECT txn_date, actual_count, ma7, ma30, sd30, forecast,
       greatest(0, CAST(round(CAST(forecast - 1.96 * sd30 AS DECIMAL(38, 8))) AS BIGINT)) AS lower_bound,
       CAST(round(CAST(forecast + 1.96 * sd30 AS DECIMAL(38, 8))) AS BIGINT) AS upper_bound,
       abs(forecast - actual_count) * 100.0 / actual_count AS error_pct
FROM f WHERE txn_date >= DATE '2025-04-01')
SELECT count(error_pct) AS n_days, avg(error_pct) AS mean_error_pct, stddev_samp(error_pct) AS std_error_pct,
       median(error_pct) AS median_error_pct FROM f
