SELECT
    platform,
    count(*) AS total_mentions,
    avg(score) AS avg_sentiment, min(score) AS min_sentiment, max(score) AS max_sentiment,
    stddev_samp(score) AS sentiment_stddev,
    sum(follower_count)::BIGINT AS total_reach,
    avg(follower_count) AS avg_follower_count,
    count(*) FILTER (score >= 0.8) AS very_positive,
    count(*) FILTER (score >= 0.6 AND score < 0.8) AS positive,
    count(*) FILTER (score >= 0.4 AND score < 0.6) AS neutral,
    count(*) FILTER (score < 0.4) AS negative,
    count(*) FILTER (score >= 0.7) AS favorable_mentions
FROM (SELECT platform, follower_count, sentiment_score AS score FROM social_mentions)
GROUP BY platform
