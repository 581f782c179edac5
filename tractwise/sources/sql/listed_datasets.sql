-- The datasets of every valid catalogue fetch.
-- uses: valid_catalogs
SELECT
    *,
    dataset ->> '$.id' AS dataset_id,
    dataset ->> '$.title_translated.en' AS title_en,
    dataset_pos = min(dataset_pos) OVER (PARTITION BY doc_id, dataset ->> '$.title_translated.en') AS first_of_title
FROM (
    SELECT
        doc_id, municipality_code, is_current, CAST(generate_subscripts(datasets, 1) - 1 AS INTEGER) AS dataset_pos,
        unnest(datasets) AS dataset
    FROM valid_catalogs
)
