-- uses: fct_listening_events
WITH episodes AS (
    SELECT
        podcast_title, episode_title, duration_bucket,
        count(*) AS events, round(avg(engagement_score) + 1e-9, 1) AS avg_engagement
    FROM fct_listening_events
    JOIN dim_episodes USING (episode_key)
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY avg_engagement DESC NULLS LAST, events DESC, podcast_title NULLS LAST,
                 episode_title, duration_bucket
    )::INT AS rank,
    *
FROM episodes
QUALIFY rank <= 10
