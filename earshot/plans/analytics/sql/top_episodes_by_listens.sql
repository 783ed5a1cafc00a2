SELECT
    row_number() OVER (ORDER BY count(*) DESC, episode_id)::INT AS rank,
    episode_id,
    count(*) AS total_listens,
    count(DISTINCT user_id) AS unique_listeners,
    avg(completion_percentage) AS avg_completion,
    count(*) FILTER (completion_percentage >= 90) AS complete_listens
FROM listening_events
GROUP BY episode_id
QUALIFY rank <= 10
