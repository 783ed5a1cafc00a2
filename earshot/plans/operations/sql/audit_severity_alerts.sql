-- uses: blocked_addresses
SELECT DISTINCT
    audit_id, event_timestamp, event_type, tenant_id, ip_address,
    CASE WHEN event_type IN ('login', 'logout', 'api_access') THEN 'low'
         WHEN event_type IN ('permission_change', 'config_change') THEN 'high'
         WHEN event_type = 'security_alert' THEN 'critical'
         ELSE 'medium' END AS severity,
    coalesce(blocked_at <= event_timestamp, false) AS is_suspicious
FROM audit_events
LEFT JOIN blocked_addresses USING (ip_address)
