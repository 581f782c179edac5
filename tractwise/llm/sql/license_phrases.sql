-- Where the base phrases of the license scan stand, for documents with unique ids.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), phrases AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
            THEN 'gpl'
    END AS label
    FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM phrases WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(found.labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
