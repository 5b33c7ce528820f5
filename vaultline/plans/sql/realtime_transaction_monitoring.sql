WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL)
SELECT count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:00:00') AS txns_current_hour,
       sum(abs(amount)) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:00:00') AS volume_current_hour,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59') AS txns_15min,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:54:59') AS txns_5min,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59' AND is_fraud) AS fraud_15min,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59' AND decline_reason IS NOT NULL) AS declined_15min,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59' AND channel = 'Mobile') AS mobile_15min,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-30 23:44:59' AND channel = 'Online') AS online_15min,
       count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-06-29 23:00:00' AND transaction_date < TIMESTAMP '2025-06-30 00:00:00') AS txns_same_hour_yesterday,
       CASE WHEN txns_current_hour < 0.5 * txns_same_hour_yesterday THEN 'ALERT: Low Volume'
            WHEN fraud_15min > 10 THEN 'ALERT: High Fraud'
            WHEN declined_15min * 100.0 / nullif(txns_15min, 0) > 5 THEN 'ALERT: High Declines'
            WHEN txns_current_hour > 1.5 * txns_same_hour_yesterday THEN 'INFO: High Volume' ELSE 'NORMAL' END AS status
FROM t
