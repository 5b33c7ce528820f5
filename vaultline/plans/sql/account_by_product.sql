WITH a AS (SELECT x.*, p.product_name, upper(trim(p.category)) AS category FROM accounts x JOIN products p ON x.product_id = p.product_id
           WHERE x.account_id IS NOT NULL)
SELECT product_id, product_name, category, count(*) AS account_count, count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_total,
       count(*) FILTER (WHERE trim(account_status) = 'Active') AS active_accounts,
       sum(CASE WHEN trim(account_status) = 'Active' THEN current_balance ELSE 0 END) AS active_balance,
       count(DISTINCT customer_id) AS unique_customers
FROM a GROUP BY 1, 2, 3
