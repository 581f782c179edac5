-- uses: datastore_records
SELECT municipality_code, resource_id, page_no, record_pos,
    TRY_CAST(regexp_extract(valor, '^\s*[+-]?[0-9]+\s*$') AS BIGINT) AS valor
FROM datastore_records
