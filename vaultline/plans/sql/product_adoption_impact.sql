WITH a AS (SELECT customer_id, count(*) AS pc FROM accounts WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' GROUP BY 1),
t AS (SELECT customer_id, count(*) AS n, sum(abs(amount)) AS v FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
c AS (SELECT c.customer_segment, coalesce(a.pc, 0) AS product_count, c.customer_lifetime_value AS clv,
             coalesce(t.n, 0) AS n, coalesce(t.v, 0) AS v, c.churn_risk_score
      FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c LEFT JOIN a USING (customer_id) LEFT JOIN t USING (customer_id)),
g AS (SELECT customer_segment, product_count, count(*) AS customer_count, avg(clv) AS avg_clv,
             avg(n) AS avg_transactions, avg(v) AS avg_volume, avg(churn_risk_score) AS churn FROM c GROUP BY 1, 2)
SELECT customer_segment, product_count, customer_count, avg_clv, avg_transactions, avg_volume, churn * 100 AS avg_churn_pct,
       avg_clv - first_value(avg_clv) OVER w AS clv_effect,
       avg_transactions - first_value(avg_transactions) OVER w AS transaction_effect,
       churn - first_value(churn) OVER w AS churn_effect,
       avg_clv - lag(avg_clv) OVER w AS marginal_clv_effect,
       CASE WHEN product_count = 1 THEN 'Baseline (1 Product)' WHEN product_count = 2 THEN 'Cross-Sell Effect (2 Products)'
            WHEN product_count >= 3 THEN 'Multi-Product Effect (3+ Products)' END AS adoption_level
FROM g WINDOW w AS (PARTITION BY customer_segment ORDER BY product_count)
