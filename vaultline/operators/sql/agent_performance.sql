WITH i AS (SELECT trim(agent_id) AS agent_id, * EXCLUDE (agent_id) FROM customer_interactions
           WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL),
g AS (SELECT agent_id, count(*) AS interaction_count, avg(duration_minutes) AS avg_duration_minutes,
             avg(coalesce(satisfaction_rating, 0)) AS avg_satisfaction, avg(sentiment_score) AS avg_sentiment,
             count(*) FILTER (WHERE resolved) * 100.0 / count(*) AS resolution_rate,
             count(*) FILTER (WHERE escalated) * 100.0 / count(*) AS escalation_rate
      FROM i GROUP BY agent_id)
SELECT *, CASE WHEN avg_satisfaction >= 4.5 THEN 'Top Performer' WHEN avg_satisfaction >= 4.0 THEN 'High Performer'
               WHEN avg_satisfaction >= 3.5 THEN 'Average' ELSE 'Needs Improvement' END AS tier
FROM g
