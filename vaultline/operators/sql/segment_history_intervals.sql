SELECT segment_history_id, customer_id, effective_date,
       CAST(lead(effective_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(effective_date) OVER w IS NULL AS is_current,
       CAST(row_number() OVER w AS INTEGER) AS version_number
FROM customer_segments_history WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, segment_history_id)
