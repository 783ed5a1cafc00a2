WITH recent AS (
    SELECT
        *,
        unnest(['platform', 'podcast']) AS dimension,
        unnest([platform, podcast_id]) AS dimension_value
    FROM social_mentions
    WHERE mention_timestamp >= TIMESTAMPTZ '2025-06-24 00:00:00+00'
      AND mention_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT
    dimension,
    row_number() OVER (
        PARTITION BY dimension ORDER BY count(*) DESC, dimension_value NULLS LAST
    )::INT AS rank,
    dimension_value,
    count(*) AS mention_count,
    avg(sentiment_score) AS avg_sentiment,
    min(sentiment_score) AS min_sentiment,
    max(sentiment_score) AS max_sentiment,
    sum(follower_count)::BIGINT AS total_reach
FROM recent
WHERE dimension = 'platform' OR dimension_value IS NOT NULL
GROUP BY dimension, dimension_value
QUALIFY dimension = 'platform' OR rank <= 5
