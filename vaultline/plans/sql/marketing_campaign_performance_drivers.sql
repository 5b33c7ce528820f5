WITH m AS (SELECT *, CASE WHEN campaign_type = 'Email' THEN 'Digital Direct' WHEN campaign_type IN ('Social Media', 'Online Display') THEN 'Digital Advertising'
                          WHEN campaign_type IN ('Direct Mail', 'TV', 'Radio') THEN 'Traditional Media' ELSE 'Other' END AS channel_group,
                  CASE WHEN roi >= 2 THEN 'Excellent' WHEN roi >= 1 THEN 'Good' WHEN roi >= 0 THEN 'Break Even' ELSE 'Loss' END AS roi_band,
                  CASE WHEN TIMESTAMP '2025-06-30 00:00:00' < start_date THEN 'Scheduled'
                       WHEN TIMESTAMP '2025-06-30 00:00:00' <= end_date THEN 'Active' ELSE 'Completed' END AS status,
                  coalesce(clicks * 100.0 / nullif(impressions, 0), 0) AS ctr, coalesce(conversions * 100.0 / nullif(clicks, 0), 0) AS conv
           FROM marketing_campaigns WHERE campaign_id IS NOT NULL)
SELECT campaign_type, target_segment, channel_group, roi_band, status, count(*) AS campaign_count, avg(ctr) AS avg_ctr,
       avg(conv) AS avg_conversion_rate, avg(roi) AS avg_roi, avg(cost_per_acquisition) AS avg_cpa, sum(budget) AS total_budget,
       sum(conversions) AS total_conversions, count(*) FILTER (WHERE roi > 1) * 100.0 / count(*) AS profitable_pct
FROM m GROUP BY 1, 2, 3, 4, 5
