-- uses: listed_resources
WITH candidates AS (
    SELECT * FROM listed_resources WHERE is_current AND first_of_title AND resource_id IS NOT NULL
)
SELECT DISTINCT
    municipality_code, 'register' AS kind, dataset_id, resource_id,
    'https://portal.example/' || municipality_code || '/api/action/datastore_search?resource_id=' || resource_id AS url
FROM candidates
WHERE title_en = 'Population by sex and age'
UNION ALL
SELECT
    municipality_code, 'geography', dataset_id, resource_id,
    'https://portal.example/' || municipality_code || '/dataset/' || dataset_id
        || '/resource/' || resource_id || '/download'
FROM candidates
WHERE title_en = 'Administrative units of the city' AND resource_format = 'JSON'
    AND contains(resource_name, 'SeccionsCensals')
QUALIFY resource_pos = min(resource_pos) OVER (PARTITION BY municipality_code)
