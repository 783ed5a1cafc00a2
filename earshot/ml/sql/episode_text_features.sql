-- uses: latest_episodes
WITH texts AS (
    SELECT
        episode_id, coalesce(title, '') AS t, coalesce(description, '') AS d,
        ['amazing', 'great', 'excellent', 'fantastic', 'awesome', 'best'] AS positive,
        positive || ['bad', 'terrible', 'awful', 'worst', 'horrible', 'disappointing'] AS listed
    FROM latest_episodes
)
SELECT
    episode_id,
    length(t)::INT AS title_length,
    len(regexp_extract_all(t, '[^\pZ\t-\r\x85]+'))::INT AS title_word_count,
    length(d)::INT AS description_length,
    len(regexp_extract_all(d, '[^\pZ\t-\r\x85]+'))::INT AS description_word_count,
    len(string_split(d, '.'))::INT AS description_sentence_count,
    contains(t, '?')::INT AS has_question_in_title,
    regexp_matches(t, '\p{Nd}')::INT AS has_number_in_title,
    coalesce(len([w FOR w IN positive IF contains(lower(t), w)])
             / nullif(len([w FOR w IN listed IF contains(lower(t), w)]), 0), 0.5)
        AS title_sentiment,
    coalesce(len([w FOR w IN positive IF contains(lower(d), w)])
             / nullif(len([w FOR w IN listed IF contains(lower(d), w)]), 0), 0.5)
        AS description_sentiment
FROM texts
