WITH t AS (SELECT CAST(transaction_date AS DATE) AS txn_date, merchant_category, abs(amount) AS x FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y)
SELECT txn_date,
       coalesce(sum(x) FILTER (WHERE merchant_category = 'Grocery'), 0) AS grocery,
       coalesce(sum(x) FILTER (WHERE merchant_category = 'Restaurant'), 0) AS restaurant,
       coalesce(sum(x) FILTER (WHERE merchant_category = 'Retail'), 0) AS retail,
       coalesce(sum(x) FILTER (WHERE merchant_category = 'Online Shopping'), 0) AS online_shopping,
       coalesce(sum(x) FILTER (WHERE merchant_category = 'Travel'), 0) AS travel
FROM t GROUP BY txn_date
