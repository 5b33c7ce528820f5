WITH t AS (SELECT merchant_category, channel, CAST(abs(amount) AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) y
           WHERE transaction_date >= TIMESTAMP '2025-04-01 23:59:59'),
g AS (SELECT merchant_category, channel, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM t GROUP BY 1, 2),
f AS (SELECT *, q3 - q1 AS iqr, std / nullif(mean, 0) * 100 AS cv, (mean - median) / nullif(std, 0) AS skew,
             q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM g)
SELECT f.*, (SELECT count(*) FROM t WHERE t.merchant_category IS NOT DISTINCT FROM f.merchant_category
             AND t.channel = f.channel AND (t.x < f.lower_fence OR t.x > f.upper_fence)) AS outlier_count
FROM f
