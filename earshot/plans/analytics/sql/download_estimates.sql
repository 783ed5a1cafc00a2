-- uses: latest_episodes
WITH sizes AS (
    SELECT
        episode_id,
        coalesce(length(title), 0) AS t,
        coalesce(length(description), 0) AS d,
        greatest(duration_seconds, 0) // 60 AS m
    FROM latest_episodes
)
SELECT
    episode_id,
    least(t, 75) * least(d, 260) * least(m, 72) // 120 AS predicted_downloads,
    predicted_downloads * 7 // 10 AS downloads_lower,
    predicted_downloads * 13 // 10 AS downloads_upper,
    0.8::DOUBLE AS success_probability,
    if(t < 30, ['Consider a more descriptive title'], [])
    || if(d < 100, ['Add more detailed description'], [])
    || if(m < 20, ['Consider longer episode format'], []) AS recommendations
FROM sizes
