-- uses: stage_podcasts
WITH seen AS (
    SELECT *, unnest(['2025-04-01', '2025-05-01', '2025-06-01', '2025-07-01']::DATE[]) AS run_date
    FROM stage_podcasts
)
SELECT *
FROM seen
WHERE (ingestion_timestamp AT TIME ZONE 'UTC') < run_date OR run_date = DATE '2025-07-01'
QUALIFY row_number() OVER (
    PARTITION BY podcast_id, run_date
    ORDER BY ingestion_timestamp DESC,
             list_position(['rss', 'spotify', 'apple'], source_type) NULLS LAST,
             source_type NULLS LAST
) = 1
