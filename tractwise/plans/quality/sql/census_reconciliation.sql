-- uses: census_lines
WITH figures AS (
    SELECT
        municipality_code, year, table_no, sexo, edad, nacionalidad, lugar_nacimiento, relacion_nacimiento, section_id,
        min(value) AS value
    FROM census_lines WHERE municipality_code IS NOT NULL AND level <> 'Districts' AND value IS NOT NULL GROUP BY ALL
)
SELECT
    *, published - section_sum AS difference,
    CASE WHEN published IS NULL THEN 'unpublished' WHEN published = section_sum THEN 'equal' ELSE 'differs' END
        AS status
FROM (
    SELECT
        * EXCLUDE (section_id, value), min(value) FILTER (section_id IS NULL) AS published,
        count(section_id) AS sections,
        CAST(coalesce(sum(value) FILTER (section_id IS NOT NULL), 0) AS BIGINT) AS section_sum
    FROM figures GROUP BY ALL
)
