-- uses: atlas_lines, incomes
WITH series AS (
    SELECT section_id, municipality_code, district_code,
        CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year
    FROM atlas_lines WHERE level = 'Sections' GROUP BY section_id, municipality_code, district_code
), candidates AS (
    SELECT
        s.section_id, s.year, o.net_income AS published, d.net_income AS district, m.net_income AS municipality,
        e.net_income + (l.net_income - e.net_income) * (s.year - e.year) / (l.year - e.year) AS interpolated
    FROM series s
    LEFT JOIN incomes o ON o.section_id = s.section_id AND o.year = s.year
    ASOF LEFT JOIN incomes e ON e.section_id = s.section_id AND s.year > e.year
    ASOF LEFT JOIN incomes l ON l.section_id = s.section_id AND s.year < l.year
    LEFT JOIN incomes d ON d.level = 'Districts' AND d.municipality_code = s.municipality_code
        AND d.district_code = s.district_code AND d.year = s.year
    LEFT JOIN incomes m ON m.level = 'Municipality' AND m.municipality_code = s.municipality_code AND m.year = s.year
)
SELECT
    section_id, year, coalesce(published, interpolated, district, municipality) AS net_income,
    CASE WHEN published IS NOT NULL THEN 'published' WHEN interpolated IS NOT NULL THEN 'interpolated'
        WHEN district IS NOT NULL THEN 'district' WHEN municipality IS NOT NULL THEN 'municipality' ELSE 'none' END
            AS source
FROM candidates
