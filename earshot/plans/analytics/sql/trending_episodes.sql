-- uses: dim_episodes
WITH activity AS (
    SELECT
        tenant_id, episode_id,
        count(*) AS interaction_count, count(DISTINCT user_id) AS unique_users,
        avg(completion_percentage) AS avg_completion,
        sum(listening_duration_minutes) AS total_minutes,
        round(interaction_count * avg_completion * ln(unique_users + 1), 2) AS trending_score
    FROM listening_events
    WHERE (event_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-06-30'
    GROUP BY tenant_id, episode_id
)
SELECT
    tenant_id,
    row_number() OVER (
        PARTITION BY tenant_id ORDER BY trending_score DESC NULLS LAST, episode_id
    )::INT AS rank,
    episode_id, episode_title, podcast_title, podcast_category AS category,
    interaction_count, unique_users, avg_completion, total_minutes, trending_score
FROM activity
JOIN dim_episodes USING (episode_id)
WHERE interaction_count >= 10 AND podcast_title IS NOT NULL
QUALIFY rank <= 20
