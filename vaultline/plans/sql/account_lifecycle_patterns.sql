WITH a AS (SELECT x.*, upper(trim(p.category)) AS product_category, c.customer_segment,
                  (date_part('year', age(coalesce(x.close_date, DATE '2025-06-30'), x.open_date)) * 12 + date_part('month', age(coalesce(x.close_date, DATE '2025-06-30'), x.open_date))) AS age_m
           FROM accounts x JOIN products p ON x.product_id = p.product_id JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON x.customer_id = c.customer_id
           WHERE x.account_id IS NOT NULL AND x.open_date >= DATE '2022-06-30'),
t AS (SELECT account_id, count(*) AS n, sum(abs(amount)) AS v FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y GROUP BY 1)
SELECT CAST(date_trunc('month', open_date) AS DATE) AS cohort_month, product_category, customer_segment,
       CASE WHEN age_m < 3 THEN '0-3 months' WHEN age_m < 6 THEN '3-6 months' WHEN age_m < 12 THEN '6-12 months'
            WHEN age_m < 24 THEN '12-24 months' ELSE '24+ months' END AS age_bucket,
       count(*) AS account_count, count(*) FILTER (WHERE trim(account_status) = 'Active') AS active_accounts,
       count(*) FILTER (WHERE close_date IS NOT NULL) AS closed_accounts,
       count(*) FILTER (WHERE trim(account_status) = 'Active') * 100.0 / count(*) AS retention_rate_pct,
       avg(current_balance) AS avg_balance, avg(coalesce(n, 0)) AS avg_lifetime_transactions, avg(coalesce(v, 0)) AS avg_lifetime_volume
FROM a LEFT JOIN t USING (account_id) GROUP BY 1, 2, 3, 4
