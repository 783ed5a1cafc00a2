-- uses: latest_events
SELECT
    user_id, tenant_id,
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS metric_date,
    sum(listening_duration_minutes) AS total_listening_minutes,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT episode_id) AS unique_episodes,
    avg(completion_percentage) / 100 AS avg_completion_rate
FROM latest_events
GROUP BY ALL
