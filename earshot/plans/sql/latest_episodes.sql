SELECT *
FROM rss_episodes
WHERE episode_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY ingestion_timestamp DESC) = 1
