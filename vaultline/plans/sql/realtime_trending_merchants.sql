WITH t AS (SELECT x.*, trim(m.merchant_name) AS mname, m.category AS mcat,
                  CASE WHEN m.is_online THEN 'Online Merchant' ELSE 'Physical Merchant' END AS mtype
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x JOIN merchants m ON x.merchant_id = m.merchant_id
           WHERE m.merchant_name IS NOT NULL AND x.transaction_date >= TIMESTAMP '2025-06-30 22:00:00'),
g AS (SELECT mname AS merchant_name, mcat AS category, mtype AS merchant_type,
             count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:00:00') AS cur,
             count(*) FILTER (WHERE transaction_date < TIMESTAMP '2025-06-30 23:00:00') AS prev,
             sum(abs(amount)) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:00:00') AS volume_current_hour,
             count(DISTINCT customer_id) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:00:00') AS unique_customers,
             count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59') AS m15
      FROM t GROUP BY 1, 2, 3 HAVING cur > 0)
SELECT merchant_name, category, merchant_type, cur AS txns_current_hour, prev AS txns_previous_hour, volume_current_hour,
       unique_customers, m15 AS txns_15min, cur - prev AS change, (cur - prev) * 100.0 / nullif(prev, 0) AS growth_pct,
       m15 / 15.0 AS velocity_per_minute,
       CASE WHEN cur >= 2 * prev THEN '🔥 Hot' WHEN cur >= 1.5 * prev THEN '📈 Trending Up'
            WHEN cur <= 0.5 * prev THEN '📉 Trending Down' ELSE '➡️ Stable' END AS trend,
       CAST(row_number() OVER (ORDER BY cur DESC, merchant_name, category, merchant_type) AS INTEGER) AS activity_rank
FROM g QUALIFY activity_rank <= 50
