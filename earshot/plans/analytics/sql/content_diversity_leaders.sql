-- uses: user_activity
SELECT
    row_number() OVER (ORDER BY unique_episodes / total_events DESC, user_id)::INT AS rank,
    user_id, unique_episodes, total_events, unique_episodes / total_events AS diversity_ratio
FROM user_activity
WHERE total_events >= 2
QUALIFY rank <= 10
