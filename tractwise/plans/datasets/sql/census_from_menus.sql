-- uses: census_cells, census_export_manifest
WITH pooled AS (
    SELECT *, concat(municipality_code, district_code, section_code) AS place
    FROM census_cells WHERE municipality_code IS NOT NULL
), layouts AS (
    SELECT export_id, [count(sexo) > 0, count(edad) > 0, count(nacionalidad) > 0, count(lugar_nacimiento) > 0,
        count(relacion_nacimiento) > 0] AS layout
    FROM pooled GROUP BY ALL
), placed AS (
    SELECT DISTINCT export_id, year, [min(table_pos) OVER alike, min(export_id) OVER alike] AS table_order
    FROM layouts JOIN census_export_manifest ON table_id = CAST(export_id AS VARCHAR)
    WINDOW alike AS (PARTITION BY year, layout)
), lines AS (
    SELECT * FROM (SELECT * EXCLUDE (year, table_no) FROM pooled)
    JOIN (SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY table_order) AS table_no FROM placed)
        USING (export_id)
), names AS (
    SELECT DISTINCT name FROM lines WHERE year = (SELECT min(year) FROM lines)
), kept AS (
    SELECT year, place, level, municipality_code, district_code
    FROM lines JOIN (SELECT year, max(table_no) AS needed FROM lines GROUP BY ALL) USING (year)
    GROUP BY ALL HAVING count(DISTINCT table_no) = min(needed)
), published AS (
    SELECT level, municipality_code, district_code, section_code, year, name, min(value) AS value
    FROM lines JOIN (SELECT year, name, min(table_no) AS table_no FROM lines GROUP BY ALL) USING (year, name, table_no)
    SEMI JOIN names USING (name)
    SEMI JOIN kept USING (year, place)
    GROUP BY ALL
), unpublished AS (
    SELECT year, municipality_code, district_code FROM kept WHERE level = 'Sections'
    EXCEPT
    SELECT year, municipality_code, district_code FROM kept WHERE level = 'Districts'
)
SELECT * FROM published WHERE value IS NOT NULL
UNION ALL BY NAME
SELECT d.*, 'Districts' AS level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
FROM (SELECT *, unnest((SELECT list(name) FROM names)) AS name FROM unpublished) d
LEFT JOIN published USING (year, municipality_code, district_code, name)
GROUP BY ALL
