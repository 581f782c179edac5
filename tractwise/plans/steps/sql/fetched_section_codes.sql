-- uses: fetched_records
SELECT
    doc_id, record_pos,
    coalesce(record ->> '$.codi_districte', record ->> '$.DISTRITO') AS district_code,
    coalesce(record ->> '$.codi_seccio', record ->> '$.SECCION') AS section_code
FROM fetched_records
WHERE page_kind = 'geography'
