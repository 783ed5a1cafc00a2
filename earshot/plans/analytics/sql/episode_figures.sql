-- uses: latest_episodes
SELECT * FROM latest_episodes LEFT JOIN episode_performance USING (episode_id)
