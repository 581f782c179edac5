-- uses: datastore_records
SELECT
    municipality_code, resource_id, page_no, record_pos,
    CASE WHEN strftime(wall_time, '%Y-%m-%dT%H:%M:%S') = data_referencia
        THEN timezone('UTC', timezone('Europe/Madrid', wall_time)) END AS data_referencia
FROM (SELECT *, TRY_CAST(data_referencia AS TIMESTAMP) AS wall_time FROM datastore_records)
