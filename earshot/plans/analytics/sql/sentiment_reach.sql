WITH classed AS (
    SELECT
        sentiment_score AS score, follower_count AS followers,
        CASE WHEN score >= 0.8 THEN 'Very Positive' WHEN score >= 0.6 THEN 'Positive'
             WHEN score >= 0.4 THEN 'Neutral' WHEN score < 0.4 THEN 'Negative' END AS category
    FROM social_mentions
)
SELECT
    coalesce(category, 'All') AS sentiment_category,
    count(*) AS mention_count,
    avg(score) AS avg_sentiment, min(score) AS min_sentiment, max(score) AS max_sentiment,
    stddev_samp(score) AS sentiment_stddev,
    avg(followers) AS avg_reach, sum(followers)::BIGINT AS total_potential_reach,
    min(followers) AS min_reach, max(followers) AS max_reach
FROM classed
GROUP BY ROLLUP (category)
HAVING category IS NOT NULL OR grouping(category) = 1
