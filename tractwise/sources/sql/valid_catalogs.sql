SELECT
    doc_id, municipality_code, json_extract(document, '$.result.results[*]') AS datasets,
    doc_id = max(doc_id) OVER (PARTITION BY municipality_code) AS is_current,
    lag(doc_id) OVER (PARTITION BY municipality_code ORDER BY doc_id) AS previous_doc_id
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM catalog_docs)
WHERE json_type(document, '$.result.results') = 'ARRAY'
