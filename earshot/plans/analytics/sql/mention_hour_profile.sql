SELECT
    platform,
    hour(mention_timestamp AT TIME ZONE 'UTC')::INT AS mention_hour,
    count(*) AS hourly_mentions,
    avg(sentiment_score) AS hourly_avg_sentiment
FROM social_mentions
GROUP BY ALL
