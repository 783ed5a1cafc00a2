-- uses: scored_events
SELECT
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS metric_date,
    podcast_id,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_listeners,
    avg(completion_fraction) AS avg_completion_rate,
    avg(engagement_score) AS avg_engagement_score,
    sum(listening_duration_minutes) AS total_play_time_minutes
FROM scored_events
WHERE podcast_id IS NOT NULL
GROUP BY ALL
