WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y WHERE transaction_date >= TIMESTAMP '2024-06-30 00:00:00'),
p AS (SELECT customer_id, CAST(date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2025-06-30') AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(abs(amount)) AS monetary FROM t GROUP BY customer_id),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r_score,
             ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
             ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score FROM p)
SELECT *, r_score + f_score + m_score AS rfm_total,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost' ELSE 'Potential Loyalists' END AS rfm_segment
FROM s
