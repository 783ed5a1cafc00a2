WITH objects AS (
    SELECT *, if(json_valid(message_value), message_value, '{}')::JSON AS body FROM event_messages
), parsed AS (
    SELECT
        * EXCLUDE (message_value, body),
        [
            if(json_type(body, field) = 'VARCHAR', body ->> field, NULL)
            FOR field IN [
                'event_id', 'user_id', 'episode_id', 'session_id', 'timestamp', 'event_type',
                'platform', 'device_type', 'app_version', 'location_country'
            ]
        ] AS texts,
        unnest(json_transform(
            body,
            '{"position_seconds": "INTEGER", "completion_percentage": "DOUBLE",
              "skip_count": "INTEGER", "rewind_count": "INTEGER",
              "fast_forward_count": "INTEGER", "pause_count": "INTEGER"}'
        ))
    FROM objects
)
SELECT
    message_key, topic, message_partition, message_offset, broker_timestamp,
    texts[1] AS event_id, texts[2] AS user_id, texts[3] AS episode_id, texts[4] AS session_id,
    try_cast(texts[5] AS TIMESTAMPTZ) AS event_timestamp, texts[6] AS event_type,
    position_seconds, completion_percentage,
    texts[7] AS platform, texts[8] AS device_type, texts[9] AS app_version,
    texts[10] AS location_country,
    skip_count, rewind_count, fast_forward_count, pause_count,
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    hour(event_timestamp AT TIME ZONE 'UTC')::INT AS event_hour,
    event_id IS NOT NULL AND user_id IS NOT NULL AND episode_id IS NOT NULL
        AND event_timestamp IS NOT NULL AS is_valid_event,
    coalesce(event_type = 'play', false) AS is_session_start,
    coalesce(event_type IN ('complete', 'skip'), false) AS is_session_end
FROM parsed
