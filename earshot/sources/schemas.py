"""Declared schemas of the raw tables. Nothing is inferred from the data."""

RAW_SCHEMAS = {
    "listening_events": """
        event_id string, user_id string, session_id string, episode_id string, podcast_id string,
        tenant_id string, user_type string, event_type string, event_timestamp timestamp,
        position_seconds int, completion_percentage double, listening_duration_minutes double,
        platform string, device_type string, location_country string, skip_count int,
        rewind_count int, ingestion_timestamp timestamp
    """,
    "event_messages": """
        message_offset bigint, message_partition int, topic string, message_key string,
        message_value string, broker_timestamp timestamp
    """,
    "feed_fetches": """
        fetch_id bigint, feed_url string, fetched_at timestamp, http_status int,
        response_body string
    """,
    "rss_feeds": """
        feed_url string, title string, description string, published_date date,
        raw_content string, episode_count bigint, tenant_id string, ingestion_timestamp timestamp,
        source_type string
    """,
    "rss_episodes": """
        episode_id string, feed_url string, title string, description string,
        duration_seconds int, episode_number int, published_date date, release_time timestamp,
        audio_url string, file_size bigint, ingestion_timestamp timestamp, source_type string
    """,
    "episode_performance": """
        episode_id string, downloads bigint, completion_rate double, engagement_score double,
        rating double, listening_hours double
    """,
    "social_mentions": """
        mention_id string, podcast_id string, platform string, mention_text string,
        sentiment_score double, mention_timestamp timestamp, follower_count bigint,
        author_username string, retweet_count bigint, like_count bigint, url string
    """,
    "tenants": """
        tenant_id string, tenant_name string, tier string, tenant_status string,
        max_podcasts bigint, max_episodes bigint, max_api_calls_per_hour bigint,
        max_storage_gb bigint, max_users bigint, created_at timestamp
    """,
    "api_requests": """
        request_id bigint, requested_at timestamp, client_ip string, tenant_id string,
        user_id string, endpoint string, response_code int, latency_seconds double
    """,
    "audit_events": """
        audit_id bigint, event_timestamp timestamp, event_type string, user_id string,
        tenant_id string, ip_address string, user_agent string, details string, session_id string
    """,
    "query_log": """
        job_id string, query_hash string, execution_time double, bytes_processed bigint,
        bytes_billed bigint, slot_time bigint, cache_hit boolean, logged_at timestamp
    """,
    "inference_log": """
        model_name string, logged_at timestamp, inference_time_ms double, throughput_rps double,
        memory_usage_mb double, batch_size int, is_quantized boolean, is_cached boolean
    """,
}

EVENT_TYPES = ("play", "pause", "skip", "complete", "download")
