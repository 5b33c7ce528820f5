WITH customer AS (SELECT customer_id AS id FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL),
account AS (SELECT account_id AS id FROM accounts WHERE account_id IS NOT NULL),
product AS (SELECT product_id AS id FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
payment AS (SELECT transaction_id AS id FROM bank_transactions WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL),
report AS (SELECT report_id AS id FROM regulatory_reports WHERE report_id IS NOT NULL)
SELECT 'account_events' AS table_name, 'account_id' AS column_name, 'relationships' AS test, count(*) AS failures
FROM account_events WHERE account_id IS NOT NULL AND account_id NOT IN (FROM account)
UNION ALL SELECT 'account_events', 'customer_id', 'relationships', count(*) FROM account_events WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM customer)
UNION ALL SELECT 'account_events', 'product_id', 'relationships', count(*) FROM account_events WHERE product_id IS NOT NULL AND product_id NOT IN (FROM product)
UNION ALL SELECT 'risk_assessments', 'customer_id', 'relationships', count(*) FROM risk_assessments WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM customer)
UNION ALL SELECT 'risk_assessments', 'risk_score', 'expression', count(*) FROM risk_assessments WHERE risk_score < 0 OR risk_score > 1
UNION ALL SELECT 'risk_assessments', 'transaction_volume_last_90d', 'expression', count(*) FROM risk_assessments WHERE transaction_volume_last_90d < 0
UNION ALL SELECT 'regulatory_reports', 'customer_id', 'relationships', count(*) FROM regulatory_reports WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM customer)
UNION ALL SELECT 'regulatory_reports', 'account_id', 'relationships', count(*) FROM regulatory_reports WHERE account_id IS NOT NULL AND account_id NOT IN (FROM account)
UNION ALL SELECT 'regulatory_reports', 'transaction_id', 'relationships', count(*) FROM regulatory_reports WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (FROM payment)
UNION ALL SELECT 'regulatory_reports', 'original_report_id', 'relationships', count(*) FROM regulatory_reports WHERE original_report_id IS NOT NULL AND original_report_id NOT IN (FROM report)
UNION ALL SELECT 'regulatory_reports', 'amount_reported', 'expression', count(*) FROM regulatory_reports WHERE amount_reported < 0
UNION ALL SELECT 'regulatory_reports', 'penalty_amount', 'expression', count(*) FROM regulatory_reports WHERE penalty_amount < 0
UNION ALL SELECT 'bank_transactions', 'transaction_date', 'recency', CASE WHEN count(*) > 0 THEN 0 ELSE 1 END FROM bank_transactions
WHERE account_id IS NOT NULL AND transaction_date BETWEEN TIMESTAMP '2025-06-29 23:59:59' AND TIMESTAMP '2025-06-30 23:59:59'
