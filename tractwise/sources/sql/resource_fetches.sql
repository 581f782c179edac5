-- Every fetch of a resource page with its kind and records. Both are null for an invalid fetch.
SELECT
    * EXCLUDE (document),
    CASE WHEN json_type(document) = 'ARRAY' THEN 'geography'
        WHEN json_type(document, '$.result.records') = 'ARRAY' THEN 'register' END AS page_kind,
    CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN json_type(document, '$.result.records') = 'ARRAY' THEN json_extract(document, '$.result.records[*]') END
            AS records
FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM resource_docs)
