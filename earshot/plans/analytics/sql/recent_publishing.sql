-- uses: episode_figures
SELECT
    feed_url,
    count(*) AS episode_count,
    avg(length(description)) AS avg_description_length,
    min(published_date) AS first_episode,
    max(published_date) AS latest_episode,
    sum(downloads)::BIGINT AS total_downloads,
    avg(rating) AS avg_rating
FROM episode_figures
WHERE feed_url IS NOT NULL AND published_date >= DATE '2025-06-01'
GROUP BY feed_url
