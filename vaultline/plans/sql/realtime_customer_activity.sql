WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-06-30 22:59:59'),
g AS (SELECT customer_id, count(*) AS txn_count, sum(abs(amount)) AS volume,
             string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels_used,
             string_agg(DISTINCT merchant_category, ', ' ORDER BY merchant_category) AS categories_used,
             count(*) FILTER (WHERE is_fraud) AS fraud_count, count(*) FILTER (WHERE abs(amount) > 10000) AS high_value_count
      FROM t GROUP BY customer_id),
s AS (SELECT *, CASE WHEN txn_count >= 10 THEN 'Very High' WHEN txn_count >= 5 THEN 'High' WHEN txn_count >= 2 THEN 'Moderate' ELSE 'Low' END AS activity_level,
             CASE WHEN fraud_count > 0 THEN 'ALERT: Fraud Detected' WHEN txn_count > 10 OR volume > 10000 THEN 'ALERT: Unusual Activity'
                  WHEN high_value_count > 0 THEN 'INFO: High Value Activity' ELSE 'NORMAL' END AS status FROM g)
SELECT * FROM s ORDER BY CASE status WHEN 'ALERT: Fraud Detected' THEN 1 WHEN 'ALERT: Unusual Activity' THEN 2
                              WHEN 'INFO: High Value Activity' THEN 3 ELSE 4 END, volume DESC, customer_id LIMIT 200
