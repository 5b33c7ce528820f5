WITH t AS (SELECT merchant_category, channel, hour(transaction_date) AS hour, is_international,
                  dayofweek(transaction_date) IN (0, 6) AS is_weekend, is_fraud, fraud_score FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x),
g AS (SELECT merchant_category, channel, hour, is_international, is_weekend, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_fraud) AS fraud_count, avg(fraud_score) AS avg_fraud_score,
             stddev_samp(fraud_score) AS sd
      FROM t GROUP BY ALL HAVING count(*) >= 100),
r AS (SELECT *, CAST(round(CAST(fraud_count * 100.0 / total_transactions AS DECIMAL(38, 8)), 2) AS DOUBLE) AS historical_rate_pct FROM g),
k AS (SELECT *, CAST(round(CAST(least(greatest(historical_rate_pct
        * CASE WHEN hour >= 22 OR hour <= 6 THEN 1.3 WHEN hour BETWEEN 9 AND 17 THEN 0.9 ELSE 1.0 END
        * CASE WHEN is_international THEN 1.5 ELSE 1.0 END * CASE WHEN is_weekend THEN 1.2 ELSE 1.0 END
        * (1 + 0.5 * coalesce(sd, 0)), 0), 100) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS predicted_risk_pct FROM r)
SELECT merchant_category, channel, hour, is_international, is_weekend, total_transactions, fraud_count,
       historical_rate_pct, avg_fraud_score, predicted_risk_pct,
       CASE WHEN predicted_risk_pct >= 5 THEN 'Critical' WHEN predicted_risk_pct >= 2 THEN 'High'
            WHEN predicted_risk_pct >= 1 THEN 'Medium' ELSE 'Low' END AS risk_level,
       CAST(round(CAST(total_transactions * 30.0 / 180.0 * predicted_risk_pct / 100.0 AS DECIMAL(38, 8))) AS BIGINT) AS expected_frauds_30d
FROM k
