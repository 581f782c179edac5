-- uses: fetched_records
SELECT doc_id, record_pos, record ->> '$._id' AS record_id, record ->> '$.Valor' AS valor
FROM fetched_records
WHERE page_kind = 'register'
