WITH banded AS (
    SELECT
        *,
        1 + len([edge FOR edge IN [10, 25, 50, 75, 90] IF completion_percentage >= edge])::INT
            AS band_order
    FROM listening_events
    WHERE completion_percentage IS NOT NULL
)
SELECT
    band_order,
    ['Immediate Skip (0-10%)', 'Early Skip (10-25%)', 'Mid Skip (25-50%)', 'Late Skip (50-75%)',
     'Near Complete (75-90%)', 'Complete (90%+)'][band_order] AS listening_behavior,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    avg(completion_percentage) AS avg_completion_in_range
FROM banded
GROUP BY band_order
