-- uses: resource_fetches
SELECT * FROM resource_fetches
WHERE page_kind IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY municipality_code, resource_id, page_no)
