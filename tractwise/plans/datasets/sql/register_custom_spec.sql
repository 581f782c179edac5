-- uses: datastore_records
WITH details AS (
    SELECT
        municipality_code,
        printf('%02d-%02d', CAST(codi_districte AS INTEGER), CAST(codi_barri AS INTEGER)) AS area,
        data_referencia AS snapshot,
        sexe AS sex,
        CASE WHEN regexp_full_match(edat_1, '[0-9]{1,3}') THEN
            CASE WHEN CAST(edat_1 AS INTEGER) <= 17 THEN '0-17' WHEN CAST(edat_1 AS INTEGER) <= 64 THEN '18-64'
                WHEN CAST(edat_1 AS INTEGER) <= 120 THEN '65+' END
        END AS age_group,
        CAST(valor AS DOUBLE) AS value
    FROM datastore_records
    WHERE regexp_full_match(codi_districte, '[0-9]{1,9}') AND regexp_full_match(codi_barri, '[0-9]{1,9}')
        AND regexp_full_match(valor, '[0-9]{1,9}')
)
SELECT 'detail' AS kind, * FROM details
UNION ALL BY NAME
SELECT 'area_sum' AS kind, municipality_code, area, snapshot, sum(value) AS value FROM details GROUP BY ALL
UNION ALL BY NAME
SELECT 'group_sum' AS kind, municipality_code, sex, age_group, sum(value) AS value FROM details GROUP BY ALL
UNION ALL BY NAME
SELECT 'snapshot_mean' AS kind, municipality_code, snapshot, avg(value) AS value FROM details GROUP BY ALL
