-- uses: section_counts
WITH known AS (
    SELECT section_id, year, population FROM section_counts WHERE population IS NOT NULL
)
SELECT
    section_id, year, previous_population, population, population - previous_population AS change,
    CASE WHEN previous_population IS NULL THEN 'appeared' WHEN population IS NULL THEN 'vanished'
        WHEN population > previous_population THEN 'grew' WHEN population < previous_population THEN 'shrank'
        ELSE 'unchanged' END AS status
FROM known FULL JOIN (SELECT section_id, year + 1 AS year, population AS previous_population FROM known)
    USING (section_id, year)
WHERE year IN (SELECT year FROM known INTERSECT SELECT year + 1 FROM known)
