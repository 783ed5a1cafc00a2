SELECT *
FROM rss_feeds
QUALIFY row_number() OVER (
    PARTITION BY feed_url
    ORDER BY ingestion_timestamp DESC,
             list_position(['rss', 'spotify', 'apple'], source_type) NULLS LAST,
             source_type NULLS LAST
) = 1
