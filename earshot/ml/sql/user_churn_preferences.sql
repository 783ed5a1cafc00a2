-- uses: user_features
SELECT
    user_id,
    greatest(0, least(1, 1 - (listening_frequency + avg_completion_rate + 1 - skip_rate) / 3))
        AS risk_score,
    if(genre_diversity > 0.5, 'varied', 'focused') AS content_type,
    if(short_episode_preference > 0.5, 'short', 'long') AS episode_length,
    if(morning_listening > 0.5, 'morning', 'evening') AS listening_time,
    if(platform_diversity > 0.5, 'multi-platform', 'single-platform') AS platform_preference
FROM user_features
