-- uses: fetched_records, current_resource_pages
SELECT
    municipality_code, resource_id, page_no, record_pos,
    record ->> '$.Data_Referencia' AS data_referencia, record ->> '$.Codi_Districte' AS codi_districte,
    record ->> '$.Codi_Barri' AS codi_barri, record ->> '$.SEXE' AS sexe, record ->> '$.EDAT_1' AS edat_1,
    record ->> '$.Valor' AS valor
FROM fetched_records SEMI JOIN current_resource_pages USING (doc_id)
WHERE page_kind = 'register'
