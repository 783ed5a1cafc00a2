SELECT
    CASE WHEN grouping(platform) = 0 THEN 'platform'
         WHEN grouping(device_type) = 0 THEN 'device_type'
         ELSE 'event_type' END AS dimension,
    coalesce(platform, device_type, event_type) AS dimension_value,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    avg(completion_percentage) AS avg_completion,
    min(completion_percentage) AS min_completion,
    max(completion_percentage) AS max_completion,
    stddev_samp(completion_percentage) AS completion_stddev,
    count(*) FILTER (completion_percentage >= 80) AS high_completion_events
FROM listening_events
GROUP BY GROUPING SETS (platform, device_type, event_type)
