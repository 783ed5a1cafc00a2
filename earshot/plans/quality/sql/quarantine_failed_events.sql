SELECT
    event_id, user_id, episode_id, event_type, completion_percentage, ingestion_timestamp,
    if(event_type NOT IN ('play', 'pause', 'skip', 'complete', 'download'), ['accepted_values'], [])
    || if(completion_percentage NOT BETWEEN 0 AND 100, ['between'], [])
    || if(count(event_id) OVER (PARTITION BY event_id) > 1, ['unique'], []) AS failed_checks
FROM listening_events
QUALIFY len(failed_checks) > 0
