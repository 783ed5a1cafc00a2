-- uses: distinct_requests
WITH windows AS (
    SELECT
        floor(epoch(requested_at) / 300)::BIGINT AS slot,
        count(*) AS requests,
        count(*) FILTER (response_code < 500) AS good
    FROM distinct_requests
    WHERE response_code IS NOT NULL
    GROUP BY slot
), breaches AS (
    SELECT *, slot - row_number() OVER (ORDER BY slot) AS spell
    FROM windows
    WHERE 100 * good < 99 * requests
)
SELECT
    to_timestamp(300 * min(slot)) AS incident_start,
    to_timestamp(300 * (min(slot) + 1)) AS alerted_at,
    to_timestamp(300 * (max(slot) + 1)) AS incident_end,
    sum(requests)::BIGINT AS request_count,
    sum(requests - good)::BIGINT AS error_count,
    sum(good) / sum(requests) AS availability,
    min(good / requests) AS worst_availability,
    max(slot) = (SELECT max(slot) FROM windows) AS is_open
FROM breaches
GROUP BY spell
