-- uses: section_counts, section_geography
SELECT municipality_code, district_code, section_code, year, population, district_name, neighborhood_name
FROM section_counts JOIN section_geography USING (municipality_code, district_code, section_code)
WHERE population IS NOT NULL
