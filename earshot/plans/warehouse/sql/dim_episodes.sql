-- uses: stage_episodes, dim_podcast
SELECT
    episode_key, episode_id, e.podcast_id, podcast_title,
    category AS podcast_category, author AS podcast_author,
    episode_title, episode_description, episode_number, duration_seconds, duration_minutes,
    CASE WHEN duration_seconds >= 3600 THEN 'long'
         WHEN duration_seconds >= 1800 THEN 'medium'
         ELSE 'short' END AS duration_bucket,
    published_date, audio_url
FROM stage_episodes e
LEFT JOIN dim_podcast p ON p.podcast_id = e.podcast_id
QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY ingestion_timestamp DESC) = 1
