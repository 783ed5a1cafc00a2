-- uses: latest_polls, latest_episodes
WITH hosting AS (
    SELECT
        tenant_id, count(DISTINCT feed_url) AS podcasts, count(episode_id) AS episodes,
        sum(file_size) / 2 ^ 30 AS gb
    FROM latest_polls
    LEFT JOIN latest_episodes USING (feed_url)
    GROUP BY tenant_id
), api AS (
    SELECT
        tenant_id,
        count(DISTINCT user_id) AS users,
        count(DISTINCT request_id) FILTER (
            requested_at >= TIMESTAMPTZ '2025-06-30 23:00:00+00'
            AND requested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
        ) AS calls
    FROM api_requests
    GROUP BY tenant_id
), used AS (
    SELECT
        tenant_id, tenant_status,
        unnest(['podcasts', 'episodes', 'storage_gb', 'users', 'api_calls_per_hour']) AS resource,
        unnest([podcasts, episodes, gb, users, calls]) AS amount,
        unnest([max_podcasts, max_episodes, max_storage_gb, max_users, max_api_calls_per_hour])
            AS quota_limit
    FROM tenants
    LEFT JOIN hosting USING (tenant_id)
    LEFT JOIN api USING (tenant_id)
)
SELECT
    tenant_id, resource, coalesce(amount, 0) AS current_usage, quota_limit,
    CASE WHEN quota_limit = -1 THEN NULL
         WHEN quota_limit < 1 THEN 0
         ELSE round(100 * current_usage / quota_limit + sign(current_usage) * 1e-9, 2) END
        AS utilization_percent,
    tenant_status = 'active' AND (quota_limit = -1 OR current_usage + 1 <= quota_limit)
        AS can_add_one
FROM used
