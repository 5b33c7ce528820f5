WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59'),
g AS (SELECT count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:54:59') AS txns_5min,
             count(*) AS txns_15min, avg(processing_time_ms) AS avg_processing_ms,
             quantile_cont(processing_time_ms, 0.95) AS p95_processing_ms,
             count(*) FILTER (WHERE decline_reason IS NULL) * 100.0 / nullif(count(*), 0) AS success_rate_pct,
             count(*) FILTER (WHERE fraud_score >= 0.7) AS high_risk_15min,
             CASE WHEN count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:54:59' AND channel = 'Mobile') > 0 THEN 'UP' ELSE 'DOWN' END AS mobile_status,
             CASE WHEN count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:54:59' AND channel = 'Online') > 0 THEN 'UP' ELSE 'DOWN' END AS online_status,
             CASE WHEN count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:54:59' AND channel = 'ATM') > 0 THEN 'UP' ELSE 'DOWN' END AS atm_status,
             CASE WHEN count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:54:59' AND channel = 'Branch') > 0 THEN 'UP' ELSE 'DOWN' END AS branch_status
      FROM t)
SELECT *, CASE WHEN success_rate_pct < 95 THEN 'DEGRADED: Low Success Rate' WHEN avg_processing_ms > 1000 THEN 'DEGRADED: Slow Processing'
               WHEN txns_5min = 0 THEN 'CRITICAL: No Transactions' WHEN high_risk_15min > 20 THEN 'WARNING: High Fraud Activity'
               ELSE 'HEALTHY' END AS system_status
FROM g
