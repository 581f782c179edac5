-- uses: income_atlas, atlas_headlines
SELECT
    h.*,
    (SELECT CAST(count(DISTINCT name) AS INTEGER) FROM income_atlas a
        WHERE a.level = h.level AND a.municipality_code = '08019') AS level_columns
FROM atlas_headlines h
WHERE municipality_code = '08019'
