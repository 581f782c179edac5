-- uses: datastore_records
SELECT
    municipality_code, resource_id, page_no, record_pos,
    CASE WHEN years <= 17 THEN '0-17' WHEN years <= 64 THEN '18-64' WHEN years <= 120 THEN '65+' END AS edat_1,
    TRY_CAST(regexp_extract(valor, '^[0-9]{1,9}$') AS BIGINT) AS valor
FROM (SELECT *, TRY_CAST(regexp_extract(edat_1, '^[0-9]{1,3}$') AS INTEGER) AS years FROM datastore_records)
