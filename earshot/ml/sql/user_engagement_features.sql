-- uses: recent_listens
WITH features AS (
    SELECT
        user_id,
        count(DISTINCT utc_time::DATE) / 90 AS listening_frequency,
        count(*) / 90 AS sessions_per_day,
        avg(minutes) AS avg_session_duration,
        avg(completion_percentage / 100) AS avg_completion_rate,
        count(*) FILTER (completion_percentage < 10) / count(*) AS skip_rate,
        count(DISTINCT podcast_id) / count(*) AS content_diversity,
        count(DISTINCT episode_id) / count(*) AS episode_exploration
    FROM recent_listens
    GROUP BY user_id
)
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), 0)
FROM (SELECT DISTINCT user_id FROM listening_events)
LEFT JOIN features USING (user_id)
