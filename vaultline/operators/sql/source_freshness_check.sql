WITH m AS (SELECT 'bank_transactions' AS table_name, max(transaction_date) AS mx FROM bank_transactions
           UNION ALL SELECT 'fraud_alerts', max(alert_date) FROM fraud_alerts
           UNION ALL SELECT 'customer_interactions', max(interaction_date) FROM customer_interactions
           UNION ALL SELECT 'credit_applications', max(application_date) FROM credit_applications)
SELECT table_name, mx AS max_loaded_at, epoch_us(TIMESTAMP '2025-06-30 23:59:59' - mx) / 3.6e9 AS age_hours,
       CASE WHEN mx IS NULL THEN 'error' WHEN epoch_us(TIMESTAMP '2025-06-30 23:59:59' - mx) / 3.6e9 <= 24 THEN 'pass'
            WHEN epoch_us(TIMESTAMP '2025-06-30 23:59:59' - mx) / 3.6e9 <= 48 THEN 'warn' ELSE 'error' END AS status
FROM m
