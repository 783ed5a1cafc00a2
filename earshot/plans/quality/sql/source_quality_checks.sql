SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (VALUES
    ('rss_feeds', 'feed_url', 'not_null', (SELECT count(*) - count(feed_url) FROM rss_feeds)),
    ('rss_feeds', 'feed_url', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM rss_feeds GROUP BY feed_url HAVING count(feed_url) > 1))),
    ('rss_feeds', 'published_date', 'not_null',
     (SELECT count(*) - count(published_date) FROM rss_feeds)),
    ('rss_feeds', 'ingestion_timestamp', 'not_null',
     (SELECT count(*) - count(ingestion_timestamp) FROM rss_feeds)),
    ('rss_episodes', 'episode_id', 'not_null',
     (SELECT count(*) - count(episode_id) FROM rss_episodes)),
    ('rss_episodes', 'episode_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM rss_episodes GROUP BY episode_id HAVING count(episode_id) > 1))),
    ('rss_episodes', 'feed_url', 'not_null', (SELECT count(*) - count(feed_url) FROM rss_episodes)),
    ('rss_episodes', 'published_date', 'not_null',
     (SELECT count(*) - count(published_date) FROM rss_episodes)),
    ('rss_episodes', 'ingestion_timestamp', 'not_null',
     (SELECT count(*) - count(ingestion_timestamp) FROM rss_episodes)),
    ('rss_episodes', 'duration_seconds', 'between',
     (SELECT count(*) FROM rss_episodes WHERE duration_seconds NOT BETWEEN 1 AND 36000)),
    ('listening_events', 'event_id', 'not_null',
     (SELECT count(*) - count(event_id) FROM listening_events)),
    ('listening_events', 'event_id', 'unique',
     (SELECT count(*)
      FROM (SELECT 1 FROM listening_events GROUP BY event_id HAVING count(event_id) > 1))),
    ('listening_events', 'user_id', 'not_null',
     (SELECT count(*) - count(user_id) FROM listening_events)),
    ('listening_events', 'episode_id', 'not_null',
     (SELECT count(*) - count(episode_id) FROM listening_events)),
    ('listening_events', 'ingestion_timestamp', 'not_null',
     (SELECT count(*) - count(ingestion_timestamp) FROM listening_events)),
    ('listening_events', 'event_type', 'accepted_values',
     (SELECT count(*) FROM listening_events
      WHERE event_type NOT IN ('play', 'pause', 'skip', 'complete', 'download'))),
    ('listening_events', 'completion_percentage', 'between',
     (SELECT count(*) FROM listening_events WHERE completion_percentage NOT BETWEEN 0 AND 100))
) checks (table_name, column_name, check_name, failures)
