-- The records of every valid fetch of a resource page, current or not.
-- uses: resource_fetches
SELECT * FROM (
    SELECT * EXCLUDE (records), CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos,
        unnest(records) AS record
    FROM resource_fetches
)
WHERE json_type(record) = 'OBJECT'
