-- uses: listed_resources
SELECT municipality_code, doc_id, dataset_pos, dataset_id, title_en, resource_pos, resource_id, resource_name,
    resource_format
FROM listed_resources
WHERE is_current
