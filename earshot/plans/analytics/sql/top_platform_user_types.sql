SELECT
    row_number() OVER (ORDER BY count(*) DESC, platform NULLS LAST, user_type NULLS LAST)::INT
        AS rank,
    platform, user_type, count(*) AS events, avg(completion_percentage) AS avg_completion
FROM listening_events
GROUP BY platform, user_type
QUALIFY rank <= 5
