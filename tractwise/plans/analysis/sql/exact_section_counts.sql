-- The numbers that the section sketches estimate.
-- uses: atlas_lines
SELECT province_code, year, count(*) AS figures, count(DISTINCT section_id) AS sections
FROM atlas_lines
WHERE level = 'Sections' AND value IS NOT NULL
GROUP BY CUBE (province_code, year)
