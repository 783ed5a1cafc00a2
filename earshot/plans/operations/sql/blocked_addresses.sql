WITH attempts AS (
    SELECT DISTINCT audit_id, ip_address, event_timestamp
    FROM audit_events
    WHERE event_type = 'failed_auth' AND ip_address IS NOT NULL
), counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY ip_address ORDER BY epoch_us(event_timestamp)
            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
        ) AS in_window
    FROM attempts
)
SELECT
    ip_address,
    min(event_timestamp) AS blocked_at,
    arg_min(in_window, event_timestamp) AS attempts_in_window
FROM counted
WHERE in_window >= 5
GROUP BY ip_address
