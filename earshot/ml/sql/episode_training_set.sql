-- uses: episode_figures
SELECT
    episode_id,
    coalesce(hour(release_time AT TIME ZONE 'UTC') / 23, 0) AS release_hour,
    (isodow(published_date) - 1) / 6 AS day_of_week,
    day(published_date) / 31 AS day_of_month,
    month(published_date) / 12 AS month_of_year,
    (quarter(published_date) - 1) / 3 AS quarter_of_year,
    (isodow(published_date) > 5)::INT AS is_weekend,
    (strftime(published_date, '%m-%d') IN ('01-01', '07-04', '12-25'))::INT AS is_holiday,
    coalesce(duration_seconds / 60, 30) AS duration_minutes,
    coalesce(e.episode_number, 1) AS episode_number,
    (coalesce(e.episode_number, 1) = 1)::INT AS is_series_premiere,
    coalesce(downloads, 0) AS downloads,
    coalesce(completion_rate, 0.5) AS completion_rate,
    coalesce(engagement_score, 0.5) AS engagement_score,
    coalesce(rating, 0.5) AS rating
FROM episode_figures e
WHERE published_date >= DATE '2024-07-01'
