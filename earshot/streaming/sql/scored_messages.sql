-- uses: stream_events_to_bronze
SELECT
    *,
    time_bucket(INTERVAL 5 MINUTE, event_timestamp, 'UTC') AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    completion_percentage AS p,
    coalesce(skip_count, 0)::DOUBLE AS s,
    coalesce(rewind_count, 0)::DOUBLE AS r,
    if(position_seconds > 3600, 1, 0) AS is_long,
    CASE WHEN p >= 80 THEN least(100, 95 + 5 * is_long + least(2 * r, 10) - least(3 * s, 15))
         WHEN p >= 50
             THEN least(100, 32 + 0.6 * p + 3 * is_long + least(1.5 * r, 8) - least(2 * s, 10))
         WHEN p >= 25 THEN least(100, 1 + 1.2 * p + 2 * is_long + least(r, 5) - least(1.5 * s, 8))
         WHEN p < 25 THEN greatest(0, p + least(r, 3) - least(s, 5)) END AS engagement_score
FROM stream_events_to_bronze
