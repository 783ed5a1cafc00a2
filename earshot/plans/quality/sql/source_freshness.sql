WITH spans (table_name, row_count, earliest_record, latest_record, warn_after, error_after) AS (
    SELECT 'rss_feeds', count(*), min(ingestion_timestamp), max(ingestion_timestamp), 6, 12
    FROM rss_feeds
    UNION ALL
    SELECT 'rss_episodes', count(*), min(ingestion_timestamp), max(ingestion_timestamp), 6, 12
    FROM rss_episodes
    UNION ALL
    SELECT 'listening_events', count(*), min(ingestion_timestamp), max(ingestion_timestamp), 6, 12
    FROM listening_events
    UNION ALL
    SELECT 'social_mentions', count(*), min(mention_timestamp), max(mention_timestamp), 6, 12
    FROM social_mentions
    UNION ALL
    SELECT 'api_requests', count(*), min(requested_at), max(requested_at), 1, 6
    FROM api_requests
)
SELECT
    table_name, row_count, earliest_record, latest_record,
    (epoch_us(TIMESTAMPTZ '2025-07-01 06:00:00+00') - epoch_us(latest_record)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > error_after THEN 'error'
         WHEN age_hours > warn_after THEN 'warn'
         ELSE 'pass' END AS status
FROM spans
