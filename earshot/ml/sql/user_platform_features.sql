-- uses: recent_listens
WITH platforms AS (
    SELECT
        user_id,
        least(count(*) / 3, 1) AS platform_diversity,
        max(n) / sum(n) AS primary_platform_loyalty
    FROM (
        SELECT user_id, count(*) AS n
        FROM recent_listens WHERE platform IS NOT NULL GROUP BY user_id, platform
    )
    GROUP BY user_id
), peaks AS (
    SELECT
        user_id,
        max((hour BETWEEN 6 AND 11)::DOUBLE) AS morning_listening,
        max((hour BETWEEN 18 AND 23)::DOUBLE) AS evening_listening
    FROM (
        SELECT user_id, hour(utc_time) AS hour
        FROM recent_listens
        GROUP BY user_id, hour
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, hour) <= 3
    )
    GROUP BY user_id
), weekends AS (
    SELECT user_id, avg((isodow(utc_time) > 5)::INT) AS weekend_listening
    FROM recent_listens
    GROUP BY user_id
)
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), 0)
FROM (SELECT DISTINCT user_id FROM listening_events)
LEFT JOIN platforms USING (user_id)
LEFT JOIN peaks USING (user_id)
LEFT JOIN weekends USING (user_id)
