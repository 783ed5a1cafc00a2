SELECT user_id, podcast_id, avg(least(completion_percentage, 100) / 100) AS rating
FROM listening_events
WHERE podcast_id IS NOT NULL AND completion_percentage > 0
GROUP BY ALL
