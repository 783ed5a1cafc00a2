SELECT
    podcast_id,
    count(*) AS mention_count,
    avg(score) AS avg_sentiment, min(score) AS min_sentiment, max(score) AS max_sentiment,
    stddev_samp(score) AS sentiment_stddev,
    count(*) FILTER (score >= 0.8) AS very_positive_count,
    count(*) FILTER (score < 0.5) AS negative_count
FROM (SELECT podcast_id, sentiment_score AS score FROM social_mentions)
GROUP BY podcast_id
