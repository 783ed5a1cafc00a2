-- uses: dim_podcast, dim_episodes, fct_listening_events
WITH catalogue AS (
    SELECT podcast_id, count(*) AS episodes, avg(duration_minutes) AS minutes
    FROM dim_episodes GROUP BY podcast_id
), listening AS (
    SELECT
        podcast_id, count(*) AS events, count(DISTINCT user_id) AS listeners,
        count(DISTINCT session_id) AS sessions,
        count(*) FILTER (event_type = 'complete') AS completed,
        avg(completion_fraction) AS completion, avg(engagement_score) AS engagement
    FROM fct_listening_events GROUP BY podcast_id
)
SELECT
    podcast_id, podcast_title, category, author,
    coalesce(episodes, 0) AS total_episodes,
    coalesce(round(minutes + sign(minutes) * 1e-9, 1), 0) AS avg_episode_minutes,
    coalesce(events, 0) AS total_listening_events,
    coalesce(listeners, 0) AS unique_listeners,
    coalesce(sessions, 0) AS total_sessions,
    coalesce(completed, 0) AS completions,
    coalesce(round(completion + sign(completion) * 1e-9, 3), 0) AS avg_completion_rate,
    coalesce(round(engagement + 1e-9, 1), 0) AS avg_engagement_score
FROM dim_podcast
LEFT JOIN catalogue USING (podcast_id)
LEFT JOIN listening USING (podcast_id)
