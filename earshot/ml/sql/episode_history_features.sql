-- uses: latest_episodes
WITH past AS (
    SELECT feed_url, published_date, downloads, completion_rate, engagement_score
    FROM latest_episodes
    JOIN episode_performance USING (episode_id)
), pairs AS (
    SELECT
        e.episode_id, e.published_date - past.published_date AS age,
        downloads, completion_rate, engagement_score
    FROM latest_episodes e
    LEFT JOIN past ON past.feed_url = e.feed_url AND past.published_date < e.published_date
)
SELECT
    episode_id,
    count(*) FILTER (age <= 7) AS episodes_last_7d,
    coalesce(avg(downloads) FILTER (age <= 7), 0) AS avg_downloads_last_7d,
    coalesce(avg(completion_rate) FILTER (age <= 7), 0) AS avg_completion_last_7d,
    coalesce(avg(engagement_score) FILTER (age <= 7), 0) AS avg_engagement_last_7d,
    count(*) FILTER (age <= 14) AS episodes_last_14d,
    coalesce(avg(downloads) FILTER (age <= 14), 0) AS avg_downloads_last_14d,
    coalesce(avg(completion_rate) FILTER (age <= 14), 0) AS avg_completion_last_14d,
    coalesce(avg(engagement_score) FILTER (age <= 14), 0) AS avg_engagement_last_14d,
    count(*) FILTER (age <= 30) AS episodes_last_30d,
    coalesce(avg(downloads) FILTER (age <= 30), 0) AS avg_downloads_last_30d,
    coalesce(avg(completion_rate) FILTER (age <= 30), 0) AS avg_completion_last_30d,
    coalesce(avg(engagement_score) FILTER (age <= 30), 0) AS avg_engagement_last_30d,
    count(*) FILTER (age <= 90) AS episodes_last_90d,
    coalesce(avg(downloads) FILTER (age <= 90), 0) AS avg_downloads_last_90d,
    coalesce(avg(completion_rate) FILTER (age <= 90), 0) AS avg_completion_last_90d,
    coalesce(avg(engagement_score) FILTER (age <= 90), 0) AS avg_engagement_last_90d
FROM pairs
GROUP BY episode_id
