SELECT transaction_id, transaction_date, amount, channel, is_fraud FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) t
