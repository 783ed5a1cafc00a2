-- uses: distinct_requests
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS request_count,
    count(*) FILTER (response_code >= 500) AS error_count,
    error_count / request_count AS error_rate,
    20 * error_count > request_count AS is_alert
FROM (
    SELECT response_code, time_bucket(INTERVAL 5 MINUTE, requested_at, 'UTC') AS window_start
    FROM distinct_requests
    WHERE response_code IS NOT NULL
)
GROUP BY window_start
