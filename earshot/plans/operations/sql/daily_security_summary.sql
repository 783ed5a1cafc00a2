-- uses: blocked_addresses
WITH entries AS (
    SELECT DISTINCT
        audit_id, ip_address, event_timestamp,
        (event_timestamp AT TIME ZONE 'UTC')::DATE AS report_date,
        event_type = 'failed_auth' AND ip_address IS NOT NULL AS is_attempt
    FROM audit_events
), aged AS (
    SELECT
        *,
        max(epoch_us(event_timestamp)) OVER (PARTITION BY report_date, ip_address, is_attempt)
            - epoch_us(event_timestamp) AS micros_before_last
    FROM entries
), days AS (
    SELECT
        report_date,
        count(*) AS audit_entries,
        count(*) FILTER (is_attempt) AS failed_attempts,
        count(*) FILTER (is_attempt AND micros_before_last < 3600000000) AS recent_failed_attempts
    FROM aged
    GROUP BY report_date
), blocks AS (
    SELECT (blocked_at AT TIME ZONE 'UTC')::DATE AS blocked_on FROM blocked_addresses
)
SELECT
    *,
    (SELECT count(*) FROM blocks WHERE blocked_on = report_date) AS newly_blocked_ips,
    (SELECT count(*) FROM blocks WHERE blocked_on <= report_date) AS blocked_ips
FROM days
