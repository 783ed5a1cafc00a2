-- uses: latest_polls
SELECT feed_url, title, episode_count, source_type, ingestion_timestamp
FROM latest_polls
ORDER BY episode_count DESC NULLS LAST, feed_url
