WITH t AS (
  SELECT DISTINCT transaction_id, customer_id, transaction_date::DATE AS d, abs(amount) AS a
  FROM bank_transactions WHERE account_id IS NOT NULL AND transaction_date <= TIMESTAMP '2025-06-30 23:59:59'),
placed AS (
  SELECT t.*, trim(h.customer_segment) AS segment_then
  FROM t LEFT JOIN customer_segments_history h ON h.customer_id = t.customer_id AND h.effective_date <= t.d
  QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY h.effective_date DESC NULLS LAST, h.segment_history_id DESC) = 1)
SELECT coalesce(segment_then, 'Unknown') AS segment_then, coalesce(c.segment, 'Unknown') AS segment_now,
       count(*) AS transaction_count, count(DISTINCT placed.customer_id) AS customer_count, sum(a) AS total_volume
FROM placed LEFT JOIN (SELECT customer_id, max(trim(customer_segment)) AS segment FROM customers GROUP BY 1) c USING (customer_id)
GROUP BY 1, 2
