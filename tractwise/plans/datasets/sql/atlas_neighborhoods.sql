-- uses: atlas_headlines, section_geography
SELECT
    municipality_code, district_code, section_code, municipality_name, year, net_income, district_name,
    neighborhood_code, neighborhood_name, aeb_code, geometry_etrs89, geometry_wgs84
FROM atlas_headlines JOIN section_geography USING (municipality_code, district_code, section_code)
