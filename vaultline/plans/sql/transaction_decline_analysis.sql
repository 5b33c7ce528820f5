WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM bank_transactions WHERE account_id IS NOT NULL) x WHERE decline_reason IS NOT NULL AND transaction_date >= TIMESTAMP '2025-04-01 00:00:00')
SELECT decline_reason, channel, merchant_category, is_international, count(*) AS decline_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_of_declines, sum(abs(amount)) AS total_amount,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT merchant_id) AS unique_merchants,
       avg(hour(transaction_date)) AS avg_hour, avg(fraud_score) AS avg_fraud_score, avg(merchant_risk_score) AS avg_merchant_risk
FROM t GROUP BY 1, 2, 3, 4
