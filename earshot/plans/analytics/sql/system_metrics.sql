SELECT
    (SELECT count(DISTINCT feed_url) FROM rss_feeds) AS total_podcasts,
    (SELECT count(DISTINCT episode_id) FROM rss_episodes) AS total_episodes,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    avg(completion_percentage) AS avg_completion,
    count(DISTINCT platform) AS platforms_count,
    count(*) FILTER (event_timestamp >= TIMESTAMPTZ '2025-06-30 23:00:00+00'
                     AND event_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS recent_events,
    (SELECT count(*) FROM social_mentions) AS total_mentions,
    (SELECT avg(sentiment_score) FROM social_mentions) AS avg_sentiment,
    (SELECT count(DISTINCT m.platform) FROM social_mentions m) AS social_platforms
FROM listening_events
