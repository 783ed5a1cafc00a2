WITH users AS (
    SELECT
        tenant_id, user_type AS user_segment, user_id,
        count(DISTINCT session_id) AS sessions,
        sum(listening_duration_minutes) AS minutes,
        avg(listening_duration_minutes) AS mean_minutes,
        count(DISTINCT episode_id) AS episodes,
        avg(completion_percentage) AS completion,
        count(DISTINCT (event_timestamp AT TIME ZONE 'UTC')::DATE) AS dates
    FROM listening_events
    WHERE event_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY ALL
)
SELECT
    tenant_id, user_segment, count(*) AS user_count,
    avg(sessions) AS avg_sessions_per_user, avg(minutes) AS avg_listening_minutes,
    avg(mean_minutes) AS avg_session_duration, avg(episodes) AS avg_unique_episodes,
    avg(completion) AS avg_completion_rate, avg(dates) AS avg_active_days
FROM users
GROUP BY ALL
