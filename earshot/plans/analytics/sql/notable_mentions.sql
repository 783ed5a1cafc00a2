WITH entrants AS (
    SELECT
        *,
        unnest(['Most Positive', 'Most Negative', 'Widest Reach']) AS mention_type,
        unnest([-sentiment_score, sentiment_score, -follower_count]) AS sort_value,
        unnest([3, 3, 10]) AS places
    FROM social_mentions
)
SELECT
    mention_type,
    row_number() OVER (
        PARTITION BY mention_type
        ORDER BY sort_value, mention_id, podcast_id NULLS LAST, platform NULLS LAST,
                 sentiment_score NULLS LAST, follower_count NULLS LAST, mention_text NULLS LAST
    )::INT AS rank,
    mention_id, podcast_id, platform, sentiment_score, follower_count, mention_text
FROM entrants
WHERE sort_value IS NOT NULL
QUALIFY rank <= places
