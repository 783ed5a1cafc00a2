-- uses: episode_figures, latest_polls
SELECT
    row_number() OVER (ORDER BY sum(downloads) DESC NULLS LAST, md5(feed_url))::INT AS rank,
    md5(feed_url) AS podcast_id,
    p.title,
    count(*) AS total_episodes,
    sum(downloads)::BIGINT AS total_downloads,
    avg(rating) AS avg_rating,
    avg(completion_rate) AS avg_completion_rate,
    sum(listening_hours) AS total_listening_hours,
    max(e.published_date) AS latest_episode_date,
    count(*) FILTER (e.published_date >= DATE '2025-06-01') AS episodes_last_30_days
FROM episode_figures e
LEFT JOIN latest_polls p USING (feed_url)
WHERE feed_url IS NOT NULL
GROUP BY feed_url, p.title
QUALIFY rank <= 100
