WITH h AS (SELECT DISTINCT customer_id, product_id FROM accounts
           WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' AND product_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM h),
c AS (SELECT x.product_id AS row_product, y.product_id AS col_product, count(*) AS n FROM h x JOIN h y
      ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT a.product_id AS row_product, b.product_id AS col_product, coalesce(c.n, 0) AS customers, ln(1 + coalesce(c.n, 0)) AS log_customers
FROM p a, p b LEFT JOIN c ON c.row_product = a.product_id AND c.col_product = b.product_id
