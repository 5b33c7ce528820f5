WITH t AS (SELECT DISTINCT transaction_id, customer_id, transaction_date AS at, abs(amount) AS size, merchant_id, device_id
           FROM bank_transactions WHERE account_id IS NOT NULL),
f AS (
  SELECT t.transaction_id, t.customer_id, t.size, t.at, t.device_id,
         count(*) FILTER (WHERE e.at >= t.at - INTERVAL 24 HOUR) AS txn_count_24h,
         coalesce(sum(e.size) FILTER (WHERE e.at >= t.at - INTERVAL 24 HOUR), 0) AS volume_24h, max(e.at) AS previous,
         avg(CAST(e.size AS DOUBLE)) FILTER (WHERE e.at >= t.at - INTERVAL 2160 HOUR) AS habit,
         count(*) FILTER (WHERE e.merchant_id = t.merchant_id) = 0 AS new_merchant, count(*) FILTER (WHERE e.device_id = t.device_id) = 0 AS new_device
  FROM t LEFT JOIN t e ON e.customer_id = t.customer_id AND e.at < t.at GROUP BY ALL)
SELECT transaction_id, customer_id, CASE WHEN previous IS NULL THEN 0 ELSE txn_count_24h END AS txn_count_24h, volume_24h,
       CAST((epoch_us("at") - epoch_us(previous)) // 1000000 AS BIGINT) AS seconds_since_previous,
       CASE WHEN habit <> 0 THEN size / habit END AS amount_ratio_90d, new_merchant,
       CASE WHEN device_id IS NOT NULL THEN new_device END AS new_device
FROM f
