-- uses: stream_events_to_bronze
SELECT
    event_id, user_id, episode_id, session_id, event_type, event_timestamp, completion_percentage,
    platform
FROM stream_events_to_bronze
WHERE is_valid_event
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY broker_timestamp, message_partition, message_offset
) = 1
