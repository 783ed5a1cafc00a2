SELECT *
FROM (VALUES
    ('stg_rss_feeds', 'silver', (SELECT count(*) FROM rss_feeds)),
    ('stg_listening_events', 'silver', (SELECT count(*) FROM listening_events)),
    ('stg_social_mentions', 'silver', (SELECT count(*) FROM social_mentions)),
    ('podcast_social_profile', 'gold', (SELECT count(DISTINCT feed_url) FROM rss_feeds)),
    ('events_with_context', 'gold', (SELECT count(*) FROM listening_events)),
    ('user_engagement_summary', 'gold', (SELECT count(DISTINCT user_id) FROM listening_events)),
    ('platform_performance', 'gold', (SELECT count(DISTINCT [platform]) FROM listening_events)),
    ('social_sentiment_by_platform', 'gold',
     (SELECT count(DISTINCT [platform]) FROM social_mentions))
) models (model_name, layer, row_count)
