-- uses: user_activity
SELECT
    row_number() OVER (ORDER BY total_events DESC, user_id)::INT AS rank,
    user_id, total_events, unique_episodes, avg_completion, max_completion, min_completion,
    platforms_used, device_types_used
FROM user_activity
QUALIFY rank <= 10
