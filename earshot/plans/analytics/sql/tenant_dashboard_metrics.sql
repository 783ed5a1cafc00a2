WITH dated AS (
    SELECT *, DATE '2025-07-01' - (event_timestamp AT TIME ZONE 'UTC')::DATE AS age
    FROM listening_events
), figures AS (
    SELECT
        tenant_id,
        [count(*) FILTER (age = 1), count(DISTINCT user_id) FILTER (age = 1),
         avg(completion_percentage) FILTER (age = 1)] AS latest,
        [count(*) FILTER (age = 2), count(DISTINCT user_id) FILTER (age = 2),
         avg(completion_percentage) FILTER (age = 2)] AS earlier
    FROM tenants
    LEFT JOIN dated USING (tenant_id)
    GROUP BY tenant_id
)
SELECT
    tenant_id,
    unnest(['total_events', 'unique_users', 'avg_completion']) AS metric_name,
    unnest(latest) AS metric_value,
    unnest(latest) - unnest(earlier) AS metric_change_24h,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS last_updated
FROM figures
