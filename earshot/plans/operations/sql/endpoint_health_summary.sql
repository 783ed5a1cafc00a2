-- uses: distinct_requests
SELECT
    endpoint,
    count(*) AS request_count,
    avg(latency_seconds) AS avg_seconds,
    min(latency_seconds) AS min_seconds,
    max(latency_seconds) AS max_seconds,
    quantile_cont(latency_seconds, 0.95) AS p95_seconds,
    count(*) FILTER (response_code IS NULL OR response_code >= 500) AS error_count,
    (request_count - error_count) / request_count AS success_rate,
    coalesce(avg_seconds > 1, false) AS is_slow,
    success_rate < 0.95 AS is_unreliable
FROM distinct_requests
GROUP BY endpoint
