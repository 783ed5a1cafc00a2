-- uses: user_activity
SELECT
    *,
    CASE WHEN total_events >= 4 AND avg_completion >= 60 THEN 'Power User'
         WHEN total_events >= 3 OR avg_completion >= 70 THEN 'Active User'
         WHEN total_events >= 2 OR avg_completion >= 50 THEN 'Regular User'
         ELSE 'Casual User' END AS user_segment
FROM user_activity
