SELECT
    CASE WHEN follower_count >= 5000 THEN 'High Influence (5K+)'
         WHEN follower_count >= 1000 THEN 'Medium Influence (1K-5K)'
         WHEN follower_count >= 500 THEN 'Low Influence (500-1K)'
         ELSE 'Micro Influence (<500)' END AS influence_tier,
    count(*) AS mention_count,
    avg(sentiment_score) AS avg_sentiment,
    sum(follower_count)::BIGINT AS total_reach,
    avg(follower_count) AS avg_followers
FROM social_mentions
WHERE follower_count IS NOT NULL
GROUP BY ALL
