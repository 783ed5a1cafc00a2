SELECT
    user_type,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    avg(completion_percentage) AS avg_completion,
    count(session_id) / nullif(sessions, 0) AS events_per_session
FROM listening_events
GROUP BY user_type
