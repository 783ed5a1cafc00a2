SELECT
    user_id,
    count(*) AS total_events,
    count(DISTINCT episode_id) AS unique_episodes,
    count(DISTINCT platform) AS platforms_used,
    count(DISTINCT device_type) AS device_types_used,
    avg(completion_percentage) AS avg_completion,
    max(completion_percentage) AS max_completion,
    min(completion_percentage) AS min_completion,
    min(event_timestamp) AS first_activity,
    max(event_timestamp) AS last_activity
FROM listening_events
GROUP BY user_id
