SELECT
    event_id, user_id, episode_id, md5(episode_id) AS episode_key, session_id, event_type,
    event_timestamp, position_seconds, completion_percentage,
    completion_percentage / 100 AS completion_fraction,
    platform, device_type, location_country, ingestion_timestamp
FROM listening_events
WHERE ingestion_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
