-- uses: podcasts_by_run
WITH versions AS (
    SELECT
        *,
        [podcast_title, podcast_description, category, author, website_url,
         explicit_flag::VARCHAR] AS tracked
    FROM podcasts_by_run
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY podcast_id ORDER BY run_date)
)
SELECT
    md5('32:' || podcast_id || '10:' || run_date) AS podcast_key,
    podcast_id, podcast_title, podcast_description, category, language, author, website_url,
    explicit_flag, total_episodes,
    run_date AS effective_date,
    coalesce(lead(run_date) OVER podcast, DATE '9999-12-31') AS expiry_date,
    lead(run_date) OVER podcast IS NULL AS is_current,
    ingestion_timestamp AS source_updated_at
FROM versions
WINDOW podcast AS (PARTITION BY podcast_id ORDER BY run_date)
