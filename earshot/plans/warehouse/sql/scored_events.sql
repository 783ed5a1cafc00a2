-- uses: latest_events, dim_episodes
WITH tied AS (
    SELECT
        v.* EXCLUDE (podcast_id), e.episode_key, e.podcast_id,
        completion_percentage / 100 AS completion_fraction,
        coalesce(e.duration_seconds, 0) AS episode_duration_seconds,
        (CASE platform WHEN 'ios' THEN 1.1 WHEN 'android' THEN 1 WHEN 'web' THEN 0.9
                       ELSE 1.05 END)::DOUBLE AS platform_weight,
        completion_percentage AS p,
        (episode_duration_seconds > 3600)::INT AS is_long,
        platform_weight * CASE WHEN p >= 80 THEN 95 + 5 * is_long
                               WHEN p >= 50 THEN 32 + 0.6 * p + 3 * is_long
                               WHEN p >= 25 THEN 11 + 0.8 * p + 2 * is_long
                               ELSE p END AS points
    FROM latest_events v
    LEFT JOIN dim_episodes e ON e.episode_id = v.episode_id
    WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
)
SELECT
    *,
    CASE WHEN p IS NOT NULL THEN round(greatest(0, least(100, points)) + 1e-9, 1) END
        AS engagement_score
FROM tied
