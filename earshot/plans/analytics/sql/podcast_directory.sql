-- uses: latest_polls, latest_episodes
SELECT
    row_number() OVER (ORDER BY count(episode_id) DESC, feed_url) AS list_position,
    (list_position - 1) // 20 + 1 AS page_number,
    feed_url,
    left(p.title, 100) AS title,
    count(episode_id) AS episode_count,
    avg(length(e.description)) AS avg_description_length,
    count(*) FILTER (e.published_date >= DATE '2025-06-01') AS recent_episodes,
    min(e.published_date) FILTER (e.published_date >= DATE '2025-06-01') AS first_recent_date,
    max(e.published_date) FILTER (e.published_date >= DATE '2025-06-01') AS latest_recent_date
FROM latest_polls p
LEFT JOIN latest_episodes e USING (feed_url)
GROUP BY feed_url, p.title
