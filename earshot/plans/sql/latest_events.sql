SELECT *
FROM listening_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingestion_timestamp DESC, user_id DESC, session_id DESC NULLS LAST, episode_id DESC,
             podcast_id DESC NULLS LAST, tenant_id DESC, user_type DESC NULLS LAST,
             event_type DESC, event_timestamp DESC, position_seconds DESC NULLS LAST,
             completion_percentage DESC NULLS LAST, listening_duration_minutes DESC NULLS LAST,
             platform DESC NULLS LAST, device_type DESC NULLS LAST,
             location_country DESC NULLS LAST, skip_count DESC NULLS LAST,
             rewind_count DESC NULLS LAST
) = 1
