-- uses: listed_resources
SELECT doc_id, dataset_pos, title_en, resource_pos, resource_id, resource_format FROM listed_resources
