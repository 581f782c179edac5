-- uses: census_lines
WITH names AS (
    SELECT year, name, min(table_no) AS table_no,
        count(DISTINCT concat(municipality_code, district_code, section_code)) AS places
    FROM census_lines WHERE municipality_code IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT unnest((SELECT list(DISTINCT year) FROM names)) AS year, name, table_no, places
    FROM names WHERE names.year = (SELECT min(year) FROM names)
)
SELECT year, name, 'extra' AS change, table_no, places FROM names ANTI JOIN expected USING (year, name)
UNION ALL
SELECT year, name, 'missing', table_no, places FROM expected ANTI JOIN names USING (year, name)
