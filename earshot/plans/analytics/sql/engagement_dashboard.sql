-- uses: fct_listening_events
SELECT
    CASE WHEN grouping(platform) = 0 THEN 'platform'
         WHEN grouping(event_type) = 0 THEN 'event_type'
         ELSE 'total' END AS dimension,
    coalesce(platform, event_type) AS dimension_value,
    count(*) AS events,
    round(avg(engagement_score) + 1e-9, 1) AS avg_engagement
FROM fct_listening_events
GROUP BY GROUPING SETS ((), platform, event_type)
