-- uses: scored_events
WITH listens AS (
    SELECT
        v.*, f.rating,
        (event_timestamp AT TIME ZONE 'UTC')::DATE AS report_date,
        row_number() OVER (PARTITION BY tenant_id, report_date, episode_id) = 1 AS is_first
    FROM scored_events v
    LEFT JOIN episode_performance f USING (episode_id)
    WHERE podcast_id IS NOT NULL
)
SELECT
    podcast_id, tenant_id, report_date,
    count(*) FILTER (event_type = 'download') AS total_downloads,
    count(DISTINCT user_id) AS unique_listeners,
    sum(listening_duration_minutes) / 60 AS total_listening_hours,
    avg(rating) FILTER (is_first) AS avg_rating,
    avg(engagement_score) AS engagement_score
FROM listens
GROUP BY podcast_id, tenant_id, report_date
