WITH c AS (SELECT * FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) x WHERE is_active),
t AS (SELECT customer_id, count(*) AS n, count(DISTINCT merchant_category) AS cats FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y
      WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY customer_id),
a AS (SELECT customer_id, count(*) FILTER (WHERE trim(account_status) = 'Active') AS active,
             count(*) FILTER (WHERE payment_due_date < DATE '2025-06-30' AND minimum_payment > 0) AS past_due
      FROM accounts WHERE account_id IS NOT NULL GROUP BY customer_id),
i AS (SELECT customer_id, count(*) FILTER (WHERE NOT resolved) AS unresolved,
             count(*) FILTER (WHERE sentiment_score < -0.2) AS negative
      FROM customer_interactions WHERE interaction_id IS NOT NULL AND interaction_date >= TIMESTAMP '2025-01-01 00:00:00'
      GROUP BY customer_id),
p AS (SELECT c.customer_id, c.customer_segment, CAST(DATE '2025-06-30' - c.last_login_date AS INTEGER) AS days_since_login,
             coalesce(t.n, 0) AS n, coalesce(t.cats, 0) AS cats, coalesce(a.active, 0) AS active,
             coalesce(a.past_due, 0) AS past_due, coalesce(i.unresolved, 0) AS unresolved,
             coalesce(i.negative, 0) AS negative, c.churn_risk_score
      FROM c LEFT JOIN t USING (customer_id) LEFT JOIN a USING (customer_id) LEFT JOIN i USING (customer_id)),
s AS (SELECT *, least(greatest(30 * churn_risk_score
        + CASE WHEN days_since_login > 90 THEN 5 WHEN days_since_login > 60 THEN 3 WHEN days_since_login > 30 THEN 1.6 ELSE 0 END
        + CASE WHEN n = 0 THEN 4.5 WHEN n < 5 THEN 3 WHEN n < 15 THEN 1.5 ELSE 0 END
        + CASE WHEN active = 0 THEN 6 WHEN past_due > 0 THEN 3.75 ELSE 0 END
        + CASE WHEN unresolved > 2 THEN 3 WHEN unresolved > 0 THEN 1.5 WHEN negative > 3 THEN 2 ELSE 0 END
        + CASE WHEN cats < 2 THEN 1.5 WHEN cats < 4 THEN 0.8 ELSE 0 END, 0), 100) AS pts FROM p)
SELECT customer_id, customer_segment, pts AS churn_points, pts * 2 AS churn_index,
       CASE WHEN pts * 2 >= 70 THEN 'Critical' WHEN pts * 2 >= 50 THEN 'High' WHEN pts * 2 >= 30 THEN 'Medium' ELSE 'Low' END AS churn_band,
       days_since_login, n AS transaction_count_90d, unresolved AS unresolved_issues
FROM s
