WITH tagged AS (
    SELECT
        md5(feed_url) AS podcast_id,
        feed_url,
        trim(title, ' ') AS podcast_title,
        trim(description, ' ') AS podcast_description,
        coalesce(regexp_extract_all(raw_content, '<language>([^<]+)</language>', 1)[1], 'en')
            AS language,
        coalesce(regexp_extract_all(raw_content, '<category>([^<]+)</category>', 1)[1], 'General')
            AS category,
        coalesce(regexp_extract_all(raw_content, '<itunes:author>([^<]+)</itunes:author>', 1)[1],
                 regexp_extract_all(raw_content, '<author>([^<]+)</author>', 1)[1],
                 'Unknown') AS author,
        regexp_extract_all(raw_content, '<link>([^<]+)</link>', 1)[1] AS website_url,
        coalesce(regexp_extract_all(raw_content, '<itunes:image href="([^"]+)"', 1)[1],
                 regexp_extract_all(raw_content, '<image><url>([^<]+)</url></image>', 1)[1])
            AS image_url,
        coalesce(regexp_extract(raw_content, '<itunes:explicit>([^<]+)</itunes:explicit>', 1)
                 IN ('true', 'yes'), false) AS explicit_flag,
        try_cast(regexp_extract(raw_content, '<itunes:episode>([0-9]+)</itunes:episode>', 1)
                 AS BIGINT) AS total_episodes,
        published_date,
        ingestion_timestamp,
        source_type
    FROM rss_feeds
    WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
      AND regexp_matches(title, '[^ ]') AND regexp_matches(feed_url, '[^ ]')
)
SELECT
    *,
    CASE WHEN length(podcast_description) > 100 THEN 3
         WHEN length(podcast_description) > 50 THEN 2
         WHEN length(podcast_description) > 0 THEN 1
         ELSE 0 END AS content_richness_score,
    md5(length(podcast_title) || ':' || podcast_title
        || coalesce(length(podcast_description) || ':' || podcast_description, '-')
        || length(category) || ':' || category
        || length(author) || ':' || author) AS content_hash
FROM tagged
