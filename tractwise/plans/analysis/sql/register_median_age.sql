-- uses: register_harmonise
WITH residents AS (
    SELECT
        *, sum(people) OVER (snapshot ORDER BY years) AS as_young, sum(people) OVER snapshot AS everyone
    FROM (SELECT *, TRY_CAST(regexp_extract(age, '^[0-9]+') AS INTEGER) AS years FROM register_harmonise)
    WHERE neighborhood_code IS NOT NULL AND people > 0 AND years <= 120
    WINDOW snapshot AS (PARTITION BY municipality_code, district_code, neighborhood_code, date_start)
)
SELECT
    municipality_code, district_code, neighborhood_code, date_start, CAST(sum(people) AS BIGINT) AS people,
    min(years) FILTER (2 * as_young >= everyone) AS median_age, sum(people * years) / sum(people) AS mean_age,
    coalesce(sum(people) FILTER (years >= 65), 0) / sum(people) AS share_65_plus
FROM residents
GROUP BY ALL
