WITH t AS (SELECT customer_id, count(*) AS txns, count(DISTINCT date_trunc('month', transaction_date)) AS months,
                  count(DISTINCT merchant_category) AS cats, count(DISTINCT channel) AS chans,
                  count(*) FILTER (WHERE channel IN ('Mobile', 'Online')) AS digital
           FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
i AS (SELECT customer_id, count(*) AS contacts, avg(satisfaction_rating) AS sat FROM customer_interactions
      WHERE interaction_id IS NOT NULL AND interaction_date >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
a AS (SELECT customer_id, count(*) AS products FROM accounts WHERE account_id IS NOT NULL AND trim(account_status) = 'Active' GROUP BY 1),
c AS (SELECT c.customer_segment, coalesce(txns, 0) AS txns, coalesce(months, 0) AS months, coalesce(cats, 0) AS cats,
             coalesce(chans, 0) AS chans, coalesce(digital, 0) AS digital, coalesce(contacts, 0) AS contacts,
             coalesce(sat, 0) AS sat, coalesce(products, 0) AS products
      FROM (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c LEFT JOIN t USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN a USING (customer_id)),
g AS (SELECT customer_segment, count(*) AS customer_count, avg(txns) AS T, avg(months) AS M, avg(cats) AS Cc, avg(chans) AS Ch,
             avg(sat) AS S, avg(products) AS P, avg(contacts) AS contacts, avg(digital) AS digital,
             count(*) FILTER (WHERE chans >= 2) * 100.0 / count(*) AS multi_channel_pct FROM c GROUP BY 1)
SELECT customer_segment, customer_count, T AS avg_transactions_90d, M AS avg_active_months, Cc AS avg_categories,
       Ch AS avg_channels, digital * 100.0 / nullif(T, 0) AS digital_adoption_pct,
       (0.3 * T + 10 * M + 5 * Cc + 15 * Ch + 10 * S + 10 * P) / 1.5 AS engagement_score,
       CASE WHEN T >= 20 AND Ch >= 2 THEN 'Highly Engaged' WHEN T >= 10 THEN 'Moderately Engaged'
            WHEN T >= 3 THEN 'Low Engagement' ELSE 'Inactive' END AS engagement_level,
       contacts AS avg_service_interactions, S AS avg_satisfaction, P AS avg_active_products, multi_channel_pct
FROM g
