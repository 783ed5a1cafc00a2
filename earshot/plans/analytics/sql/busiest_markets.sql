SELECT
    row_number() OVER (
        ORDER BY count(*) DESC, location_country NULLS LAST, platform NULLS LAST
    )::INT AS rank,
    location_country, platform,
    count(*) AS events,
    count(DISTINCT user_id) AS unique_users,
    avg(completion_percentage) AS avg_completion,
    100 * count(*) / (SELECT count(*) FROM listening_events) AS market_share
FROM listening_events
GROUP BY location_country, platform
HAVING count(*) > 1000
QUALIFY rank <= 100
