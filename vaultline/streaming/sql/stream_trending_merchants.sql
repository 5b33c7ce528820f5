WITH h AS (SELECT merchant_id, date_trunc('hour', transaction_date) AS hour_start, count(*) AS txn_count, sum(abs(amount)) AS volume
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) t GROUP BY 1, 2)
SELECT h.merchant_id, h.hour_start, h.txn_count, h.volume, coalesce(p.txn_count, 0) AS prev_hour_count,
       (h.txn_count - coalesce(p.txn_count, 0)) * 100.0 / nullif(coalesce(p.txn_count, 0), 0) AS growth_pct
FROM h LEFT JOIN h p ON p.merchant_id = h.merchant_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
