SELECT
    platform,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT episode_id) AS unique_episodes,
    avg(completion_percentage) AS avg_completion,
    stddev_samp(completion_percentage) AS completion_stddev,
    count(*) FILTER (completion_percentage >= 80) AS high_completion_events,
    total_events / unique_users AS events_per_user,
    100 * total_events / sum(count(*)) OVER () AS market_share
FROM listening_events
GROUP BY platform
