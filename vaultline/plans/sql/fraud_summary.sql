SELECT count(*) AS total_alerts,
       count(*) FILTER (WHERE investigation_status IN ('Resolved - Fraud', 'Resolved - Legitimate', 'False Positive')) AS resolved_alerts,
       count(*) FILTER (WHERE investigation_status = 'Resolved - Fraud') AS confirmed_fraud,
       count(*) FILTER (WHERE investigation_status = 'False Positive') AS false_positives,
       count(*) FILTER (WHERE investigation_status IN ('Open', 'Under Review')) AS open_alerts,
       sum(amount_recovered) AS total_recovered,
       avg(date_sub('day', alert_date, resolution_date)) AS avg_resolution_days,
       count(*) FILTER (WHERE investigation_status = 'Resolved - Fraud') * 100.0
         / nullif(count(*) FILTER (WHERE investigation_status IN ('Resolved - Fraud', 'Resolved - Legitimate', 'False Positive')), 0) AS confirmation_rate,
       count(*) FILTER (WHERE investigation_status = 'False Positive') * 100.0 / nullif(count(*), 0) AS false_positive_rate
FROM fraud_alerts WHERE alert_id IS NOT NULL
