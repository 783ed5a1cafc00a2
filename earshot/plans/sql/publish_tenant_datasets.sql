-- uses: latest_polls, latest_episodes
WITH episode_owners AS (
    SELECT episode_id, tenant_id FROM latest_episodes JOIN latest_polls USING (feed_url)
), owned (table_name, tenant_id) AS (
    SELECT 'listening_events', tenant_id FROM listening_events
    UNION ALL
    SELECT 'rss_feeds', latest_polls.tenant_id FROM rss_feeds JOIN latest_polls USING (feed_url)
    UNION ALL
    SELECT 'rss_episodes', tenant_id FROM rss_episodes LEFT JOIN episode_owners USING (episode_id)
    UNION ALL
    SELECT 'episode_performance', tenant_id
    FROM episode_performance LEFT JOIN episode_owners USING (episode_id)
), active AS (
    SELECT tenant_id FROM tenants WHERE tenant_status = 'active'
), counted AS (
    SELECT active.tenant_id, table_name, 1 AS weight FROM owned LEFT JOIN active USING (tenant_id)
    UNION ALL
    SELECT
        tenant_id,
        unnest(['listening_events', 'rss_feeds', 'rss_episodes', 'episode_performance']),
        0
    FROM (SELECT tenant_id FROM active UNION ALL SELECT NULL)
)
SELECT tenant_id, table_name, tenant_id || '_bronze' AS dataset_name, sum(weight)::BIGINT AS row_count
FROM counted
GROUP BY tenant_id, table_name
