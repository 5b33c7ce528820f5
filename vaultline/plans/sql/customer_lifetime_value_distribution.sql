WITH c AS (SELECT customer_segment, customer_lifetime_value AS v,
                  CASE WHEN customer_lifetime_value < 1000 THEN '0-1K' WHEN customer_lifetime_value < 5000 THEN '1K-5K'
                       WHEN customer_lifetime_value < 10000 THEN '5K-10K' WHEN customer_lifetime_value < 25000 THEN '10K-25K'
                       WHEN customer_lifetime_value < 50000 THEN '25K-50K' ELSE '50K+' END AS clv_bin
           FROM customers WHERE customer_id IS NOT NULL AND email IS NOT NULL AND is_active),
g AS (SELECT customer_segment, clv_bin, count(*) AS customer_count, avg(v) AS mean,
             quantile_cont(CAST(v AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(v AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(v AS DOUBLE), 0.75) AS p75, min(v) AS min_clv, max(v) AS max_clv,
             stddev_samp(CAST(v AS DOUBLE)) AS std_clv
      FROM c GROUP BY 1, 2)
SELECT customer_segment, clv_bin, customer_count,
       customer_count * 100.0 / sum(customer_count) OVER (PARTITION BY customer_segment) AS pct_of_segment,
       mean, p25, median, p75, min_clv, max_clv, std_clv, (mean - median) / nullif(std_clv, 0) AS skew
FROM g
