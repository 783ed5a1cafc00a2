-- uses: stage_listening_events, podcast_performance_metrics
SELECT *, 'success' AS status
FROM (VALUES
    ('stage_podcasts', 'silver', 'view', ['rss_feeds'], (SELECT count(*) FROM stage_podcasts)),
    ('stage_episodes', 'silver', 'view', ['rss_episodes'], (SELECT count(*) FROM stage_episodes)),
    ('stage_listening_events', 'silver', 'view', ['listening_events'],
     (SELECT count(*) FROM stage_listening_events)),
    ('dim_podcast', 'gold', 'table', ['stage_podcasts'], (SELECT count(*) FROM dim_podcast)),
    ('dim_episodes', 'gold', 'table', ['dim_podcast', 'stage_episodes'],
     (SELECT count(*) FROM dim_episodes)),
    ('fct_listening_events', 'gold', 'incremental', ['dim_episodes', 'stage_listening_events'],
     (SELECT count(*) FROM fct_listening_events)),
    ('podcast_performance_metrics', 'gold', 'table',
     ['dim_episodes', 'dim_podcast', 'fct_listening_events'],
     (SELECT count(*) FROM podcast_performance_metrics))
) models (model_name, layer, materialization, parents, row_count)
