-- uses: portal_download_manifest, resource_fetches
SELECT *, CASE WHEN fetches = 0 THEN 'missing' WHEN open_pages > 0 THEN 'retry' ELSE 'done' END AS status
FROM (
    SELECT
        municipality_code, kind, resource_id,
        count(doc_id) AS fetches,
        count(doc_id) - count(page_kind) AS failed_fetches,
        count(DISTINCT page_no) AS pages,
        count(DISTINCT page_no) FILTER (is_open) AS open_pages,
        min(page_no) FILTER (is_open) AS first_open_page
    FROM portal_download_manifest
    LEFT JOIN (
        SELECT *, count(page_kind) OVER (PARTITION BY municipality_code, resource_id, page_no) = 0 AS is_open
        FROM resource_fetches
    ) USING (municipality_code, resource_id)
    GROUP BY ALL
)
