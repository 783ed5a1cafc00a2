-- uses: podcasts_by_run
WITH versions AS (
    SELECT
        *,
        [podcast_title, category, author, total_episodes::VARCHAR, explicit_flag::VARCHAR]
            AS tracked,
        run_date::TIMESTAMP AT TIME ZONE 'UTC' AS valid_from
    FROM podcasts_by_run
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY podcast_id ORDER BY run_date)
)
SELECT
    md5('32:' || podcast_id || '10:' || run_date) AS version_id,
    podcast_id, feed_url, podcast_title, category, author, total_episodes, explicit_flag,
    valid_from,
    lead(valid_from) OVER (PARTITION BY podcast_id ORDER BY run_date) AS valid_to
FROM versions
