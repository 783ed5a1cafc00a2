SELECT *, event_timestamp AT TIME ZONE 'UTC' AS utc_time, listening_duration_minutes AS minutes
FROM listening_events
WHERE event_timestamp >= TIMESTAMPTZ '2025-04-02 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
