-- The place-years that have a line in every table of their province.
-- uses: atlas_lines
SELECT level, province_code, municipality_code, municipality_name, district_code, section_code, year
FROM atlas_lines
JOIN (SELECT province_code, count(DISTINCT table_no) AS needed FROM atlas_lines GROUP BY ALL) USING (province_code)
GROUP BY ALL
HAVING count(DISTINCT table_no) = min(needed)
