-- The resources of every valid catalogue fetch.
-- uses: listed_datasets
SELECT
    * EXCLUDE (dataset, resources, resource),
    resource ->> '$.id' AS resource_id, resource ->> '$.name' AS resource_name,
    resource ->> '$.format' AS resource_format
FROM (
    SELECT *, CAST(generate_subscripts(resources, 1) - 1 AS INTEGER) AS resource_pos, unnest(resources) AS resource
    FROM (SELECT *, json_extract(dataset, '$.resources[*]') AS resources FROM listed_datasets)
)
WHERE json_type(resource) = 'OBJECT'
