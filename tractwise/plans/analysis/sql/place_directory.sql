-- uses: atlas_lines
WITH names AS (
    SELECT municipality_code, first(municipality_name ORDER BY lines DESC, municipality_name) AS usual_name,
        count(*) AS spellings
    FROM (
        SELECT municipality_code, municipality_name, count(*) AS lines
        FROM atlas_lines WHERE municipality_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    level, municipality_code, district_code, section_code, usual_name AS municipality_name,
    CAST(coalesce(spellings, 0) AS INTEGER) AS spellings, province_code, province_name, community_code, community_name,
    min(year) AS first_year, max(year) AS last_year, CAST(count(DISTINCT year) AS INTEGER) AS years
FROM atlas_lines LEFT JOIN names USING (municipality_code) LEFT JOIN provinces USING (province_code)
GROUP BY ALL
