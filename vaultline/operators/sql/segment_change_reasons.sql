WITH h AS (SELECT *, lag(customer_segment) OVER w AS ps, lag(loyalty_tier) OVER w AS pt, lag(risk_segment) OVER w AS pr
           FROM customer_segments_history WHERE customer_id IS NOT NULL
           WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, segment_history_id)),
r AS (SELECT *, list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], loyalty_tier) AS tr,
             list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], pt) AS ptr FROM h),
x AS (SELECT segment_history_id, customer_id, list_filter([
        CASE WHEN ps IS NOT NULL AND customer_segment <> ps THEN
             CASE WHEN ps = 'Mass Market' AND customer_segment = 'Affluent' THEN 'Income Growth'
                  WHEN ps IN ('Affluent', 'Premium') AND customer_segment = 'Mass Market' THEN 'Balance Decline'
                  WHEN customer_segment = 'Premium' THEN 'High Value Customer'
                  WHEN customer_segment = 'Business' THEN 'Business Account Conversion' END END,
        CASE WHEN pt IS NOT NULL AND loyalty_tier <> pt THEN
             CASE WHEN coalesce(tr, 0) > coalesce(ptr, 0) THEN 'Loyalty Upgrade' WHEN coalesce(tr, 0) < coalesce(ptr, 0) THEN 'Tier Downgrade' END END,
        CASE WHEN pr IS NOT NULL AND risk_segment <> pr THEN
             CASE WHEN risk_segment = 'High' THEN 'Risk Flag Triggered' WHEN risk_segment = 'Low' THEN 'Risk Assessment Improved' END END],
        lambda v: v IS NOT NULL) AS reasons FROM r)
SELECT segment_history_id, customer_id,
       CASE WHEN len(reasons) > 0 THEN array_to_string(reasons[1:2], ', ') ELSE 'Periodic Review, Model Update' END AS derived_reason
FROM x
