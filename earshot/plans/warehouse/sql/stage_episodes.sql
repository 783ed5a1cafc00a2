SELECT
    md5(episode_id) AS episode_key,
    episode_id,
    md5(feed_url) AS podcast_id,
    feed_url,
    trim(title, ' ') AS episode_title,
    trim(description, ' ') AS episode_description,
    duration_seconds,
    round(duration_seconds / 60 + sign(duration_seconds) * 1e-9, 1) AS duration_minutes,
    episode_number, published_date, audio_url, ingestion_timestamp, source_type
FROM rss_episodes
WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  AND episode_id IS NOT NULL AND regexp_matches(title, '[^ ]')
