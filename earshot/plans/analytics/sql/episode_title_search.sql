-- uses: episode_figures
SELECT
    row_number() OVER (ORDER BY published_date DESC, episode_id)::INT AS rank,
    episode_id, title, downloads, published_date
FROM episode_figures
WHERE published_date >= DATE '2025-06-01' AND contains(title, 'AI')
QUALIFY rank <= 100
