WITH types AS (
    SELECT
        user_type, count(*) AS events_count, count(DISTINCT user_id) AS users_count,
        avg(completion_percentage) AS completion, avg(listening_duration_minutes) AS minutes
    FROM listening_events
    GROUP BY user_type
)
SELECT
    user_type, events_count, users_count,
    round(completion + sign(completion) * 1e-9, 2) AS avg_completion,
    round(minutes + sign(minutes) * 1e-9, 2) AS avg_session_duration,
    round(100 * events_count / sum(events_count) OVER () + 1e-9, 2) AS percentage_of_total,
    CASE WHEN completion > 80 THEN 'high' WHEN completion > 50 THEN 'medium' ELSE 'low' END
        AS engagement_level
FROM types
