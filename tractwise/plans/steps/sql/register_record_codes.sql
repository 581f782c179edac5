-- uses: datastore_records
SELECT
    municipality_code, resource_id, page_no, record_pos,
    printf('%02d', TRY_CAST(regexp_extract(codi_districte, '^\s*[+-]?[0-9]+\s*$') AS BIGINT)) AS codi_districte,
    printf('%02d', TRY_CAST(regexp_extract(codi_barri, '^\s*[+-]?[0-9]+\s*$') AS BIGINT)) AS codi_barri
FROM datastore_records
