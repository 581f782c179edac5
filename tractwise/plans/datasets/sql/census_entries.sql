-- The entries of every edition's wide table, in the columns of the first, with the derived districts.
-- uses: census_cells
WITH lines AS (
    SELECT *, concat(municipality_code, district_code, section_code) AS place
    FROM census_cells WHERE municipality_code IS NOT NULL
), names AS (
    SELECT DISTINCT name FROM lines WHERE NOT from_file AND year = (SELECT min(year) FROM lines WHERE NOT from_file)
), kept AS (
    SELECT from_file, year, place, level, province_code, municipality_code, district_code, section_code
    FROM lines JOIN (SELECT from_file, year, count(DISTINCT table_no) AS needed FROM lines GROUP BY ALL)
        USING (from_file, year)
    GROUP BY ALL HAVING count(DISTINCT table_no) = min(needed)
), published AS (
    SELECT from_file, level, province_code, municipality_code, district_code, section_code, year, name,
        min(value) AS value
    FROM lines
    JOIN (SELECT from_file, year, name, min(table_no) AS table_no FROM lines GROUP BY ALL)
        USING (from_file, year, name, table_no)
    SEMI JOIN names USING (name)
    SEMI JOIN kept USING (from_file, year, place)
    GROUP BY ALL
), unpublished AS (
    SELECT from_file, year, province_code, municipality_code, district_code FROM kept WHERE level = 'Sections'
    EXCEPT
    SELECT from_file, year, province_code, municipality_code, district_code FROM kept WHERE level = 'Districts'
)
SELECT * FROM published WHERE value IS NOT NULL
UNION ALL BY NAME
SELECT d.*, 'Districts' AS level, CAST(coalesce(sum(value), 0) AS BIGINT) AS value
FROM (SELECT *, unnest((SELECT list(name) FROM names)) AS name FROM unpublished) d
LEFT JOIN published USING (from_file, year, municipality_code, district_code, name)
GROUP BY ALL
