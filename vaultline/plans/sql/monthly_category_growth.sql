WITH t AS (
  SELECT DISTINCT transaction_id, trim(merchant_category) AS merchant_category, date_trunc('month', transaction_date) AS m,
         abs(amount) AS a
  FROM bank_transactions WHERE account_id IS NOT NULL AND transaction_date <= TIMESTAMP '2025-06-30 23:59:59'),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM t)::TIMESTAMP, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m),
v AS (
  SELECT c.merchant_category, months.m, coalesce(sum(t.a), 0) AS total_volume
  FROM (SELECT DISTINCT merchant_category FROM t) c CROSS JOIN months
  LEFT JOIN t ON t.merchant_category IS NOT DISTINCT FROM c.merchant_category AND t.m = months.m GROUP BY 1, 2)
SELECT merchant_category, strftime(m, '%Y-%m') AS year_month, total_volume,
       avg(total_volume) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3m,
       (total_volume - lag(total_volume, 12) OVER w)::DOUBLE * 100 / nullif(lag(total_volume, 12) OVER w, 0) AS yoy_growth_pct
FROM v WINDOW w AS (PARTITION BY merchant_category ORDER BY m)
