-- uses: episode_figures, dim_podcast
SELECT
    category,
    count(DISTINCT podcast_id) AS podcast_count,
    count(*) AS episode_count,
    avg(downloads) AS avg_downloads,
    stddev_samp(downloads) AS downloads_stddev,
    avg(rating) AS avg_rating,
    min(published_date) AS first_published,
    max(published_date) AS last_published
FROM episode_figures
JOIN dim_podcast ON rss_feed_url = feed_url
GROUP BY category
