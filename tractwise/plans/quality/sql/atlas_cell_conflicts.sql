-- uses: atlas_lines
SELECT
    table_no, municipality_code, district_code, section_code, year, indicator, sex, age_ranges, nationality,
    count(*) AS lines, count(DISTINCT export_id) AS exports, count(*) - count(value) AS missing_lines,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM atlas_lines)
GROUP BY ALL
HAVING count(DISTINCT value) > 1 OR count(value) BETWEEN 1 AND count(*) - 1
