-- uses: census_lines
SELECT
    year, table_no, municipality_code, district_code, section_code, sexo, edad, nacionalidad, lugar_nacimiento,
    relacion_nacimiento, count(*) AS lines, min(value) AS min_count, max(value) AS max_count,
    count(DISTINCT value) > 1 AS conflicting
FROM (SELECT DISTINCT * FROM census_lines WHERE municipality_code IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
