-- uses: harmonised_records, portal_download_manifest
WITH details AS (
    SELECT * EXCLUDE (resource_id)
    FROM harmonised_records
    SEMI JOIN (SELECT * FROM portal_download_manifest WHERE kind = 'register') USING (municipality_code, resource_id)
)
SELECT * FROM details
UNION ALL BY NAME
SELECT municipality_code, district_code, sex, age, date_start, CAST(sum(people) AS BIGINT) AS people FROM details
GROUP BY ALL
