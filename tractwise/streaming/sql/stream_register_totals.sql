-- uses: datastore_records
SELECT
    municipality_code, data_referencia AS snapshot, printf('%02d', CAST(codi_districte AS INTEGER)) AS district_code,
    count(*) AS records, CAST(sum(CAST(valor AS BIGINT)) AS BIGINT) AS people
FROM datastore_records
WHERE regexp_full_match(codi_districte, '[0-9]{1,9}') AND regexp_full_match(valor, '[0-9]{1,9}')
    AND data_referencia IS NOT NULL
GROUP BY ALL
