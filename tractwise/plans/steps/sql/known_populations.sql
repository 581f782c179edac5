-- uses: section_counts
SELECT municipality_code, district_code, section_code, year, population FROM section_counts WHERE population IS NOT NULL
