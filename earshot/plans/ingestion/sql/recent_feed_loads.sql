SELECT
    time_bucket(INTERVAL 1 HOUR, ingestion_timestamp, 'UTC') AS load_hour,
    count(*) AS polls,
    count(DISTINCT feed_url) AS feeds,
    sum(episode_count)::BIGINT AS total_episodes
FROM rss_feeds
WHERE (ingestion_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-06-30'
GROUP BY load_hour
