-- uses: stage_podcasts
SELECT
    md5('32:' || podcast_id || '10:2025-07-01') AS podcast_key,
    podcast_id, podcast_title, podcast_description, category, language, author, website_url,
    feed_url AS rss_feed_url, image_url, explicit_flag, total_episodes,
    DATE '2025-07-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current,
    source_type AS source_system, ingestion_timestamp AS source_updated_at
FROM stage_podcasts
QUALIFY row_number() OVER (
    PARTITION BY podcast_id
    ORDER BY ingestion_timestamp DESC,
             list_position(['rss', 'spotify', 'apple'], source_type) NULLS LAST,
             source_type NULLS LAST
) = 1
