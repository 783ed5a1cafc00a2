SELECT
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_events,
    count(*) FILTER (ingestion_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00') AS appended_rows,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM listening_events
GROUP BY event_date
