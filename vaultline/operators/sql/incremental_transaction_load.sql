SELECT transaction_id, transaction_date, amount, is_fraud FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) t
