SELECT customer_id, date_trunc('hour', transaction_date) AS hour_start, count(*) AS txn_count, sum(abs(amount)) AS volume,
       string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels_used, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(*) > 10 AS unusual_frequency, sum(abs(amount)) > 10000 AS unusual_volume
FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) t GROUP BY 1, 2
