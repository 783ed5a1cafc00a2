-- uses: latest_polls, episode_figures
WITH audience AS (
    SELECT
        tenant_id, count(*) AS events, count(DISTINCT user_id) AS users,
        avg(completion_percentage) AS avg_completion
    FROM listening_events
    WHERE event_timestamp >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY tenant_id
), catalogue AS (
    SELECT
        tenant_id, count(DISTINCT feed_url) AS podcasts,
        sum(downloads)::BIGINT AS total_downloads, avg(rating) AS avg_rating
    FROM latest_polls
    LEFT JOIN episode_figures USING (feed_url)
    GROUP BY tenant_id
)
SELECT
    tenant_id, coalesce(events, 0) AS total_events, coalesce(users, 0) AS unique_users,
    avg_completion, coalesce(podcasts, 0) AS total_podcasts, total_downloads, avg_rating
FROM tenants
LEFT JOIN audience USING (tenant_id)
LEFT JOIN catalogue USING (tenant_id)
