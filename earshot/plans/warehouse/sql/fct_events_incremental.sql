-- uses: scored_events
WITH loaded AS (
    SELECT
        *,
        least(DATE '2025-07-01',
              greatest(DATE '2025-04-01',
                       last_day(ingestion_timestamp AT TIME ZONE 'UTC') + 1)) AS loaded_on
    FROM scored_events
)
SELECT
    event_id, user_id, episode_id, podcast_id, event_timestamp, completion_percentage,
    engagement_score, ingestion_timestamp,
    CASE WHEN loaded_on >= DATE '2025-06-01' THEN skip_count END AS skip_count,
    loaded_on
FROM loaded
