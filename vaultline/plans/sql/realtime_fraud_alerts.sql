WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-06-30 22:59:59' AND (fraud_score >= 0.5 OR is_fraud))
SELECT t.transaction_id, t.transaction_date, t.customer_id, c.customer_segment, abs(t.amount) AS amount_abs, t.fraud_score,
       coalesce(t.is_fraud, false) AS confirmed_fraud,
       CASE WHEN fraud_score >= 0.9 AND abs(amount) > 5000 THEN 'CRITICAL' WHEN fraud_score >= 0.8 THEN 'HIGH'
            WHEN fraud_score >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS alert_priority,
       CASE WHEN fraud_score >= 0.9 THEN 'Block & Contact Customer Immediately' WHEN fraud_score >= 0.7 THEN 'Hold for Review'
            WHEN fraud_score >= 0.5 THEN 'Monitor' ELSE 'Auto-Approve' END AS recommended_action,
       coalesce(f.investigation_status, 'New Alert') AS investigation_status
FROM t JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL) c ON t.customer_id = c.customer_id
LEFT JOIN (SELECT * FROM fraud_alerts WHERE transaction_id IS NOT NULL) f ON f.transaction_id = t.transaction_id
ORDER BY fraud_score DESC, transaction_date DESC, transaction_id, investigation_status LIMIT 100
