-- uses: latest_polls
SELECT
    feed_url, title AS podcast_title, episode_count, ingestion_timestamp,
    CASE WHEN episode_count >= 20 THEN 'Established'
         WHEN episode_count >= 10 THEN 'Growing'
         ELSE 'New' END AS podcast_maturity,
    count(DISTINCT mention_id) AS total_mentions,
    avg(sentiment_score) AS avg_sentiment,
    sum(follower_count)::BIGINT AS total_reach
FROM latest_polls
LEFT JOIN social_mentions ON podcast_id = replace(lower(title), ' ', '_')
GROUP BY feed_url, title, episode_count, ingestion_timestamp
