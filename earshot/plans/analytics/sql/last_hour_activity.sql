SELECT
    CASE WHEN grouping(platform) = 0 THEN 'platform' ELSE 'user_type' END AS dimension,
    coalesce(platform, user_type) AS dimension_value,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS session_count,
    avg(completion_percentage) AS avg_completion
FROM listening_events
WHERE event_timestamp >= TIMESTAMPTZ '2025-06-30 23:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY GROUPING SETS (platform, user_type)
