WITH filled AS (
    SELECT 'rss_feeds' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM rss_feeds
    UNION ALL BY NAME
    SELECT 'rss_episodes' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM rss_episodes
    UNION ALL BY NAME
    SELECT 'listening_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM listening_events
    UNION ALL BY NAME
    SELECT 'social_mentions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM social_mentions
)
SELECT
    table_name, column_name, row_count,
    row_count - filled_count AS null_count,
    coalesce(null_count / nullif(row_count, 0), 0) AS null_share,
    null_share <= 0.05 AS nulls_ok,
    row_count >= 100 AS size_ok
FROM filled
UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
