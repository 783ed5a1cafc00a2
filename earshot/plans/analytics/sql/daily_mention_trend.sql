SELECT
    (mention_timestamp AT TIME ZONE 'UTC')::DATE AS mention_date,
    count(*) AS daily_mentions,
    avg(sentiment_score) AS daily_avg_sentiment,
    sum(follower_count)::BIGINT AS daily_total_reach
FROM social_mentions
GROUP BY ALL
