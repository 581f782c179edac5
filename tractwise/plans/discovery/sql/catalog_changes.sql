-- uses: valid_catalogs, listed_resources
WITH resources AS (
    SELECT doc_id AS listed_in, resource_id, resource_name, resource_format
    FROM listed_resources WHERE resource_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, resource_id ORDER BY dataset_pos, resource_pos) = 1
), pairs AS (
    SELECT municipality_code, doc_id, previous_doc_id FROM valid_catalogs WHERE previous_doc_id IS NOT NULL
)
SELECT
    municipality_code, doc_id, previous_doc_id, resource_id,
    CASE WHEN o.listed_in IS NULL THEN 'added' WHEN n.listed_in IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.resource_name AS old_name, o.resource_format AS old_format, n.resource_name AS new_name,
    n.resource_format AS new_format
FROM (SELECT * FROM pairs JOIN resources ON listed_in = previous_doc_id) o
FULL JOIN (SELECT * FROM pairs JOIN resources ON listed_in = doc_id) n
    USING (municipality_code, doc_id, previous_doc_id, resource_id)
WHERE o.listed_in IS NULL OR n.listed_in IS NULL
    OR o.resource_name IS DISTINCT FROM n.resource_name OR o.resource_format IS DISTINCT FROM n.resource_format
