SELECT
    'rss_feeds' AS table_name, count(*) AS row_count,
    min(ingestion_timestamp) AS earliest_record, max(ingestion_timestamp) AS latest_record
FROM rss_feeds
UNION ALL
SELECT 'listening_events', count(*), min(event_timestamp), max(event_timestamp)
FROM listening_events
UNION ALL
SELECT 'social_mentions', count(*), min(mention_timestamp), max(mention_timestamp)
FROM social_mentions
