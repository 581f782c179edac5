-- uses: register_harmonise, section_counts
SELECT *, register_people - census_people AS gap, register_people / nullif(census_people, 0) AS ratio
FROM (
    SELECT municipality_code, district_code, CAST(year(wall_time) AS INTEGER) AS year,
        CAST(sum(people) AS BIGINT) AS register_people
    FROM (SELECT *, timezone('Europe/Madrid', timezone('UTC', date_start)) AS wall_time FROM register_harmonise)
    WHERE neighborhood_code IS NOT NULL AND month(wall_time) = 1 AND day(wall_time) = 1
    GROUP BY ALL
)
LEFT JOIN (
    SELECT municipality_code, district_code, year, CAST(sum(population) AS BIGINT) AS census_people FROM section_counts
    GROUP BY ALL
) USING (municipality_code, district_code, year)
