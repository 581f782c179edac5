-- uses: harmonised_records
SELECT * EXCLUDE (resource_id) FROM harmonised_records
UNION ALL BY NAME
SELECT municipality_code, district_code, sex, age, date_start, CAST(sum(people) AS BIGINT) AS people
FROM harmonised_records
GROUP BY ALL
