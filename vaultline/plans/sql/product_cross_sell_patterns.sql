WITH a AS (SELECT account_id, customer_id, product_id, open_date, current_balance FROM accounts
           WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' AND product_id IN (SELECT product_id FROM products)),
p AS (SELECT x.customer_id, x.product_id AS product_a, y.product_id AS product_b,
             x.current_balance + y.current_balance AS combined,
             (date_part('year', age(DATE '2025-06-30', greatest(x.open_date, y.open_date))) * 12 + date_part('month', age(DATE '2025-06-30', greatest(x.open_date, y.open_date)))) AS newer_age
      FROM a x JOIN a y ON x.customer_id = y.customer_id AND x.product_id < y.product_id),
g AS (SELECT product_a, product_b, count(DISTINCT customer_id) AS customer_count,
             avg(combined) AS avg_combined_balance, avg(newer_age) AS avg_newer_account_age_months
      FROM p GROUP BY 1, 2 HAVING count(DISTINCT customer_id) >= 10)
SELECT *, customer_count * log10(greatest(avg_combined_balance, 0) + 1) AS affinity_score
FROM g ORDER BY affinity_score DESC, product_a, product_b LIMIT 100
