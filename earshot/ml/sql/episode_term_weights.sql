-- uses: latest_episodes
WITH documents AS (
    SELECT
        episode_id,
        lower(concat_ws(' ', title, description)) AS text,
        [word FOR word IN regexp_extract_all(text, '[\p{L}\p{Nd}_]{2,}')
         IF word NOT IN ('about', 'and', 'for', 'from', 'how', 'in', 'is', 'it', 'of', 'on', 'so',
                         'the', 'this', 'to', 'we', 'why', 'with')] AS words
    FROM latest_episodes
), counts AS (
    SELECT episode_id, term, count(*) AS term_count
    FROM (
        SELECT
            episode_id,
            unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM documents
    )
    GROUP BY ALL
), vocabulary AS (
    SELECT
        term, count(*) AS document_count,
        1 + ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) AS idf
    FROM counts
    GROUP BY term
    ORDER BY sum(term_count) DESC, term
    LIMIT 100
)
SELECT
    episode_id, term, term_count, document_count,
    term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY episode_id)) AS weight
FROM counts
JOIN vocabulary USING (term)
