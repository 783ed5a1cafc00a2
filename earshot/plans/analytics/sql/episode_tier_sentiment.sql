-- uses: latest_polls
SELECT
    CASE WHEN episode_count >= 20 THEN 'High Episode Count (20+)'
         WHEN episode_count >= 15 THEN 'Medium Episode Count (15-19)'
         ELSE 'Low Episode Count (<15)' END AS episode_tier,
    count(*) AS mention_count,
    avg(sentiment_score) AS avg_sentiment,
    avg(episode_count) AS avg_episodes
FROM latest_polls
JOIN social_mentions ON podcast_id = replace(lower(title), ' ', '_')
GROUP BY ALL
