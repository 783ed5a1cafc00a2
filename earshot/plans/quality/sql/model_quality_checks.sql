-- uses: stage_listening_events, podcast_performance_metrics
WITH keys (model_name, column_name, value) AS (
    SELECT 'stage_episodes', 'episode_key', episode_key FROM stage_episodes
    UNION ALL SELECT 'stage_episodes', 'episode_id', episode_id FROM stage_episodes
    UNION ALL SELECT 'stage_listening_events', 'event_id', event_id FROM stage_listening_events
    UNION ALL SELECT 'dim_episodes', 'episode_key', episode_key FROM dim_episodes
    UNION ALL SELECT 'dim_episodes', 'episode_id', episode_id FROM dim_episodes
    UNION ALL SELECT 'fct_listening_events', 'event_id', event_id FROM fct_listening_events
    UNION ALL SELECT 'podcast_performance_metrics', 'podcast_id', podcast_id
              FROM podcast_performance_metrics
), key_faults AS (
    SELECT
        model_name, column_name,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
        count(value) FILTER (n > 1) AS repeated
    FROM (VALUES
        ('stage_episodes', 'episode_key'), ('stage_episodes', 'episode_id'),
        ('stage_listening_events', 'event_id'),
        ('dim_episodes', 'episode_key'), ('dim_episodes', 'episode_id'),
        ('fct_listening_events', 'event_id'), ('podcast_performance_metrics', 'podcast_id')
    ) declared (model_name, column_name)
    LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (model_name, column_name)
    GROUP BY ALL
), checks (model_name, column_name, check_name, failures) AS (
    SELECT model_name, column_name, 'not_null', missing FROM key_faults
    UNION ALL SELECT model_name, column_name, 'unique', repeated FROM key_faults
    UNION ALL SELECT 'stage_episodes', 'podcast_id', 'not_null', count(*)
        FROM stage_episodes WHERE podcast_id IS NULL
    UNION ALL SELECT 'stage_episodes', 'duration_seconds', 'between', count(*)
        FROM stage_episodes WHERE duration_seconds NOT BETWEEN 1 AND 36000
    UNION ALL SELECT 'stage_listening_events', 'episode_id', 'not_null', count(*)
        FROM stage_listening_events WHERE episode_id IS NULL
    UNION ALL SELECT 'stage_listening_events', 'event_type', 'accepted_values', count(*)
        FROM stage_listening_events
        WHERE event_type NOT IN ('play', 'pause', 'skip', 'complete', 'download')
    UNION ALL SELECT 'stage_listening_events', 'completion_fraction', 'between', count(*)
        FROM stage_listening_events WHERE completion_fraction NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'dim_episodes', 'podcast_id', 'not_null', count(*)
        FROM dim_episodes WHERE podcast_id IS NULL
    UNION ALL SELECT 'dim_episodes', 'podcast_id', 'relationships', count(podcast_id)
        FROM dim_episodes ANTI JOIN dim_podcast USING (podcast_id)
    UNION ALL SELECT 'dim_episodes', 'duration_bucket', 'accepted_values', count(*)
        FROM dim_episodes WHERE duration_bucket NOT IN ('short', 'medium', 'long')
    UNION ALL SELECT 'fct_listening_events', 'episode_key', 'relationships', count(episode_key)
        FROM fct_listening_events ANTI JOIN dim_episodes USING (episode_key)
    UNION ALL SELECT 'fct_listening_events', 'podcast_id', 'relationships', count(podcast_id)
        FROM fct_listening_events ANTI JOIN dim_podcast USING (podcast_id)
    UNION ALL SELECT 'fct_listening_events', 'event_type', 'accepted_values', count(*)
        FROM fct_listening_events
        WHERE event_type NOT IN ('play', 'pause', 'skip', 'complete', 'download')
    UNION ALL SELECT 'fct_listening_events', 'engagement_score', 'between', count(*)
        FROM fct_listening_events WHERE engagement_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'podcast_performance_metrics', 'podcast_id', 'relationships', count(podcast_id)
        FROM podcast_performance_metrics ANTI JOIN dim_podcast USING (podcast_id)
    UNION ALL SELECT 'podcast_performance_metrics', 'avg_engagement_score', 'between', count(*)
        FROM podcast_performance_metrics WHERE avg_engagement_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'podcast_performance_metrics', 'avg_completion_rate', 'between', count(*)
        FROM podcast_performance_metrics WHERE avg_completion_rate NOT BETWEEN 0 AND 1
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
