WITH users AS (
    SELECT count(*) AS n, avg(completion_percentage) AS c FROM listening_events GROUP BY user_id
)
SELECT
    CASE WHEN n >= 3 AND c >= 70 THEN 'High Engagement'
         WHEN n >= 2 AND c >= 50 THEN 'Medium Engagement'
         WHEN c >= 30 THEN 'Low Engagement'
         ELSE 'Very Low Engagement' END AS engagement_segment,
    count(*) AS user_count, avg(n) AS avg_events_per_user, avg(c) AS avg_completion_rate
FROM users
GROUP BY engagement_segment
