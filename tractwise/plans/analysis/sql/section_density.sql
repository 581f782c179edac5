-- uses: known_populations, section_geography, section_outlines
WITH areas AS (
    SELECT municipality_code, district_code, section_code, max(area) / 1e6 AS area_km2
    FROM section_outlines GROUP BY ALL
)
SELECT
    municipality_code || district_code || section_code AS section_id, year, population, area_km2,
    population / nullif(area_km2, 0) AS density
FROM known_populations
SEMI JOIN section_geography USING (municipality_code, district_code, section_code)
LEFT JOIN areas USING (municipality_code, district_code, section_code)
