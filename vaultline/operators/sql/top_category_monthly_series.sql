WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE merchant_category IS NOT NULL),
r AS (SELECT merchant_category, CAST(row_number() OVER (ORDER BY sum(abs(amount)) DESC, merchant_category) AS INTEGER) AS category_rank
      FROM t GROUP BY 1 QUALIFY category_rank <= 5)
SELECT t.merchant_category, strftime(transaction_date, '%Y-%m') AS year_month, sum(abs(amount)) AS spend, count(*) AS txn_count, r.category_rank
FROM t JOIN r USING (merchant_category) GROUP BY 1, 2, 5
