SELECT
    event_id, user_id, episode_id, event_type, completion_percentage, event_timestamp, platform,
    device_type,
    count(*) OVER same_user AS user_total_events,
    avg(completion_percentage) OVER same_user AS user_avg_completion,
    count(*) OVER same_episode AS episode_total_listens,
    avg(completion_percentage) OVER same_episode AS episode_avg_completion,
    count(*) OVER same_platform AS platform_total_events
FROM listening_events
WINDOW same_user AS (PARTITION BY user_id),
       same_episode AS (PARTITION BY episode_id),
       same_platform AS (PARTITION BY platform)
