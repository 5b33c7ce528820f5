WITH t AS (SELECT x.*, c.customer_segment FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL) c ON x.customer_id = c.customer_id)
SELECT CAST(3 - grouping(merchant_category) - grouping(customer_segment) - grouping(channel) AS INTEGER) AS level,
       merchant_category, customer_segment, channel, sum(abs(amount)) AS spend, count(*) AS txn_count
FROM t GROUP BY ROLLUP (merchant_category, customer_segment, channel)
