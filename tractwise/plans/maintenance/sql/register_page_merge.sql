-- uses: resource_fetches, fetched_records
SELECT
    p.*, count(record) AS records,
    CAST(coalesce(sum(TRY_CAST(valor AS BIGINT)) FILTER (regexp_full_match(valor, '[0-9]{1,9}')), 0) AS BIGINT)
        AS people
FROM (
    SELECT municipality_code, resource_id, page_no, max(doc_id) AS doc_id
    FROM resource_fetches WHERE page_kind = 'register' GROUP BY ALL
) p
LEFT JOIN (SELECT doc_id, record, record ->> '$.Valor' AS valor FROM fetched_records) USING (doc_id)
GROUP BY ALL
