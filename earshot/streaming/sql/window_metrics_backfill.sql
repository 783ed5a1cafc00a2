-- uses: scored_messages
SELECT
    window_start, window_end, episode_id, platform,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_listeners,
    count(DISTINCT session_id) AS unique_sessions,
    avg(completion_percentage) AS avg_completion_rate,
    avg(engagement_score) AS avg_engagement_score,
    count(*) FILTER (event_type = 'complete') AS completion_count,
    count(*) FILTER (event_type = 'skip') AS skip_count,
    count(*) FILTER (event_type = 'download') AS download_count
FROM scored_messages
WHERE is_valid_event
GROUP BY ALL
