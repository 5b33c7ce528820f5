WITH i AS (SELECT * FROM customer_interactions WHERE interaction_id IS NOT NULL AND interaction_date >= TIMESTAMP '2025-01-01 23:59:59')
SELECT interaction_type, reason,
       CASE WHEN duration_minutes < 5 THEN 'Quick' WHEN duration_minutes < 15 THEN 'Standard' WHEN duration_minutes < 30 THEN 'Extended' ELSE 'Complex' END AS duration_band,
       CASE WHEN escalated THEN 'High' WHEN NOT resolved THEN 'Medium' ELSE 'Low' END AS severity,
       count(*) AS interaction_count, avg(satisfaction_rating) AS avg_satisfaction, avg(sentiment_score) AS avg_sentiment,
       count(*) FILTER (WHERE resolved) * 100.0 / count(*) AS resolution_rate, count(*) FILTER (WHERE escalated) * 100.0 / count(*) AS escalation_rate,
       count(*) FILTER (WHERE sentiment_score < -0.2) * 100.0 / count(*) AS negative_rate
FROM i GROUP BY 1, 2, 3, 4
