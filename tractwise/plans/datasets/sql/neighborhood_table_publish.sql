-- uses: atlas_place_years, income_atlas, section_geography
SELECT
    p.municipality_code, p.district_code, p.section_code, p.municipality_name, p.year, page_no, record_pos,
    district_name, neighborhood_code, neighborhood_name, aeb_code, name, value
FROM atlas_place_years p
JOIN section_geography USING (municipality_code, district_code, section_code)
LEFT JOIN income_atlas a ON a.municipality_code = p.municipality_code AND a.district_code = p.district_code
    AND a.section_code = p.section_code AND a.year = p.year
    AND a.municipality_name IS NOT DISTINCT FROM p.municipality_name
