-- uses: atlas_lines, atlas_place_years, income_atlas
SELECT
    level, name, coalesce(place_years, 0) AS place_years, count(value) AS filled, count(value) / place_years AS share,
    min(year) AS first_year, max(year) AS last_year, count(value) = 0 AS dropped
FROM (SELECT unnest(['Municipality', 'Districts', 'Sections']) AS level, name
    FROM (SELECT DISTINCT name FROM atlas_lines))
LEFT JOIN (SELECT level, count(*) AS place_years FROM atlas_place_years GROUP BY level) sizes USING (level)
LEFT JOIN income_atlas USING (level, name)
GROUP BY level, name, sizes.place_years
