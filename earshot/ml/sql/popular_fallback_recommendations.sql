SELECT
    tenant_id,
    row_number() OVER (
        PARTITION BY tenant_id ORDER BY count(DISTINCT user_id) DESC, podcast_id
    )::INT AS rank,
    podcast_id,
    count(DISTINCT user_id) AS listeners,
    (6 - rank) / 10 AS confidence_score
FROM listening_events
WHERE podcast_id IS NOT NULL AND completion_percentage > 0
GROUP BY tenant_id, podcast_id
QUALIFY rank <= 3
