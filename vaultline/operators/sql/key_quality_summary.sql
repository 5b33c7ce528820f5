SELECT 'bank_transactions' AS table_name, count(*) AS total_rows, count(DISTINCT transaction_id) AS distinct_keys,
       count(*) - count(DISTINCT transaction_id) AS duplicate_rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
       CAST(max(transaction_date) AS TIMESTAMP) AS last_updated FROM bank_transactions
UNION ALL
SELECT 'customer_interactions', count(*), count(DISTINCT interaction_id), count(*) - count(DISTINCT interaction_id),
       count(*) FILTER (WHERE interaction_id IS NULL), CAST(max(interaction_date) AS TIMESTAMP) FROM customer_interactions
UNION ALL
SELECT 'customers', count(*), count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id),
       count(*) FILTER (WHERE customer_id IS NULL), CAST(max(signup_date) AS TIMESTAMP) FROM customers
UNION ALL
SELECT 'accounts', count(*), count(DISTINCT account_id), count(*) - count(DISTINCT account_id),
       count(*) FILTER (WHERE account_id IS NULL), CAST(max(open_date) AS TIMESTAMP) FROM accounts
