-- uses: inhabited_sections, section_geography
SELECT
    municipality_code, district_code, neighborhood_code, year, count(*) AS sections,
    CAST(sum(population) AS BIGINT) AS population,
    CAST(coalesce(sum(population) FILTER (net_income IS NOT NULL), 0) AS BIGINT) AS covered_population,
    sum(population * net_income) / sum(population) FILTER (net_income IS NOT NULL) AS net_income
FROM inhabited_sections
JOIN (
    SELECT municipality_code, district_code, section_code, min(neighborhood_code) AS neighborhood_code
    FROM section_geography WHERE neighborhood_code IS NOT NULL GROUP BY ALL
) USING (municipality_code, district_code, section_code)
GROUP BY ALL
