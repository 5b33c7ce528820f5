WITH m AS (SELECT *, CASE WHEN campaign_type = 'Email' THEN 'Digital Direct'
                          WHEN campaign_type IN ('Social Media', 'Online Display') THEN 'Digital Advertising'
                          WHEN campaign_type IN ('Direct Mail', 'TV', 'Radio') THEN 'Traditional Media' ELSE 'Other' END AS channel_group,
                  coalesce(CAST(round(CAST(conversions * 100.0 / nullif(clicks, 0) AS DECIMAL(38, 8)), 2) AS DOUBLE), 0) AS conv
           FROM marketing_campaigns WHERE campaign_id IS NOT NULL AND end_date < TIMESTAMP '2025-06-30 00:00:00'
             AND end_date >= TIMESTAMP '2024-06-30 00:00:00'),
g AS (SELECT campaign_type, channel_group, target_segment, count(*) AS campaign_count, sum(budget) AS total_budget,
             avg(roi) AS avg_roi, avg(cost_per_acquisition) AS avg_cpa, avg(conv) AS avg_conversion_rate
      FROM m GROUP BY ALL),
e AS (SELECT *, avg_roi * avg_conversion_rate / nullif(avg_cpa, 0) AS efficiency FROM g)
SELECT *, 1000000 * efficiency / nullif(sum(efficiency) OVER (), 0) AS recommended_budget,
       CAST(row_number() OVER (ORDER BY efficiency DESC NULLS LAST, campaign_type, channel_group, target_segment) AS INTEGER) AS priority_rank,
       CASE WHEN efficiency >= quantile_cont(efficiency, 0.75) OVER () THEN 'Increase Budget'
            WHEN efficiency <= quantile_cont(efficiency, 0.25) OVER () THEN 'Decrease Budget' ELSE 'Maintain Budget' END AS recommendation
FROM e
