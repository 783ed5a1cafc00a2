-- uses: scored_events
WITH actions AS (
    SELECT
        *, coalesce(skip_count, 0)::DOUBLE AS s, coalesce(rewind_count, 0)::DOUBLE AS r,
        CASE WHEN p >= 80 THEN 95 + 5 * is_long + least(2 * r, 10) - least(3 * s, 15)
             WHEN p >= 50 THEN 32 + 0.6 * p + 3 * is_long + least(1.5 * r, 8) - least(2 * s, 10)
             WHEN p >= 25 THEN 11 + 0.8 * p + 2 * is_long + least(r, 5) - least(1.5 * s, 8)
             ELSE p + least(r, 3) - least(s, 5) END AS base
    FROM scored_events
)
SELECT
    event_id, episode_duration_seconds, platform_weight,
    CASE WHEN p IS NOT NULL
         THEN round(greatest(0, least(100, base * platform_weight)) + 1e-9, 1) END
        AS engagement_score
FROM actions
