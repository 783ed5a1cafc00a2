-- uses: episode_figures
SELECT
    md5(feed_url) AS podcast_id,
    date_trunc('month', published_date)::DATE AS month_start,
    count(*) AS episode_count,
    sum(downloads)::BIGINT AS total_downloads,
    avg(rating) AS avg_rating,
    avg(duration_seconds) / 60 AS avg_duration
FROM episode_figures
GROUP BY ALL
