WITH a AS (SELECT a.*, c.customer_segment, p.product_name,
                  CASE WHEN a.credit_limit > 0 THEN abs(a.current_balance) / a.credit_limit * 100 END AS utilization_pct,
                  coalesce(a.payment_due_date < DATE '2025-06-30' AND a.minimum_payment > 0, false) AS pd
           FROM accounts a JOIN (SELECT * FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL) c ON a.customer_id = c.customer_id JOIN products p ON a.product_id = p.product_id
           WHERE a.account_id IS NOT NULL AND trim(a.account_status) = 'Active'),
f AS (SELECT *, pd AND payment_due_date < DATE '2025-06-30' - INTERVAL 30 DAY AS l30, pd AND payment_due_date < DATE '2025-06-30' - INTERVAL 7 DAY AS l7,
             coalesce(utilization_pct, 0) AS u FROM a
      WHERE pd OR coalesce(utilization_pct, 0) > 80 OR coalesce(available_balance < 100 AND current_balance > 0, false))
SELECT account_id, customer_id, customer_segment, product_name, current_balance, utilization_pct,
       CASE WHEN l30 THEN 'CRITICAL: 30+ Days Past Due' WHEN l7 THEN 'HIGH: 7+ Days Past Due' WHEN pd THEN 'MEDIUM: Payment Past Due'
            WHEN u > 90 THEN 'HIGH: Near Credit Limit' WHEN u > 80 THEN 'MEDIUM: High Credit Utilization' ELSE 'LOW: Low Available Balance' END AS alert_type,
       CAST(CASE WHEN l30 THEN 1 WHEN u > 90 THEN 2 WHEN l7 THEN 2 ELSE 3 END AS INTEGER) AS alert_priority,
       CASE WHEN l30 THEN 'Urgent Collections Contact' WHEN l7 THEN 'Payment Reminder' WHEN pd THEN 'Payment Reminder'
            WHEN u > 90 THEN 'Credit Limit Review' WHEN u > 80 THEN 'Balance Transfer Offer' ELSE 'Monitor' END AS recommended_action,
       CAST(payment_due_date - DATE '2025-06-30' AS INTEGER) AS days_until_due
FROM f ORDER BY alert_priority, current_balance DESC, account_id LIMIT 100
