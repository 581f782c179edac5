-- uses: listed_resources
SELECT doc_id, resource_pos, resource_id, resource_name
FROM listed_resources
WHERE title_en = 'Administrative units of the city' AND first_of_title AND resource_format = 'JSON'
    AND resource_id IS NOT NULL
