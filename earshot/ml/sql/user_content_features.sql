-- uses: recent_listens, dim_podcast
WITH features AS (
    SELECT
        user_id,
        least(count(DISTINCT category) / 10, 1) AS genre_diversity,
        avg(minutes) AS avg_episode_duration,
        1 / (1 + if(count(DISTINCT minutes) < 2, 1, stddev_samp(minutes))) AS duration_consistency,
        count(*) FILTER (minutes < 15) / count(*) AS short_episode_preference,
        count(*) FILTER (minutes > 60) / count(*) AS long_episode_preference
    FROM recent_listens
    LEFT JOIN dim_podcast USING (podcast_id)
    GROUP BY user_id
)
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), 0)
FROM (SELECT DISTINCT user_id FROM listening_events)
LEFT JOIN features USING (user_id)
