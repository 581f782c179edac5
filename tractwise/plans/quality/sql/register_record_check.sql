-- uses: datastore_records
SELECT *, count(*) AS records
FROM (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN 'missing'
            WHEN field IN ('SEXE', 'EDAT_1') THEN CASE WHEN NOT EXISTS (
                SELECT 1 FROM register_dictionary
                WHERE desc_dimensio = field AND codi_dimensio = value AND desc_valor_en IS NOT NULL
            ) THEN 'unknown_code' END
            WHEN field = 'Data_Referencia' THEN
                CASE WHEN strftime(TRY_CAST(value AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM value
                    THEN 'bad_time' END
            WHEN NOT regexp_full_match(value, '[0-9]{1,9}') THEN 'not_integer'
        END AS problem
    FROM (
        SELECT
            municipality_code, resource_id,
            unnest(['Data_Referencia', 'Codi_Districte', 'Codi_Barri', 'SEXE', 'EDAT_1', 'Valor']) AS field,
            unnest([data_referencia, codi_districte, codi_barri, sexe, edat_1, valor]) AS value
        FROM datastore_records
    )
)
WHERE problem IS NOT NULL
GROUP BY ALL
