-- uses: scored_events
SELECT
    event_id, user_id, session_id, episode_id, episode_key, podcast_id, event_type,
    event_timestamp, position_seconds, completion_percentage, completion_fraction, platform,
    device_type, location_country, episode_duration_seconds, platform_weight, engagement_score,
    ingestion_timestamp
FROM scored_events
