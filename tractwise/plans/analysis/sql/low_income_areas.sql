-- uses: incomes, section_geography
WITH RECURSIVE outlines AS (
    SELECT municipality_code, municipality_code || district_code || section_code AS section_id, geometry_etrs89
    FROM section_geography
), low AS (
    SELECT s.section_id, year
    FROM incomes s JOIN incomes m USING (municipality_code, year)
    WHERE m.level = 'Municipality' AND s.net_income < m.net_income AND s.section_id IN (SELECT section_id FROM outlines)
), corners AS (
    SELECT DISTINCT
        municipality_code, section_id, year,
        trim(unnest(string_split(regexp_extract(geometry_etrs89, '(?s)\(\((.*?)\)\)', 1), ',')), ' ') AS point
    FROM outlines JOIN low USING (section_id)
), touching AS (
    SELECT DISTINCT year, a.section_id, b.section_id AS neighbour
    FROM corners a JOIN corners b USING (municipality_code, year, point) WHERE point <> ''
), reach AS (
    SELECT section_id, year, section_id AS member FROM low
    UNION
    SELECT r.section_id, r.year, neighbour FROM reach r JOIN touching t ON t.section_id = member AND t.year = r.year
)
SELECT section_id, year, min(member) AS area_id, count(*) AS area_sections FROM reach GROUP BY ALL
