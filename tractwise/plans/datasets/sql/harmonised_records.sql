-- Every accepted record of every current datastore page, harmonised.
-- uses: datastore_records
WITH labels AS (
    SELECT desc_dimensio, codi_dimensio, min(desc_valor_en) AS label FROM register_dictionary GROUP BY ALL
)
SELECT
    municipality_code, resource_id,
    printf('%02d', CAST(codi_districte AS INTEGER)) AS district_code,
    printf('%02d', CAST(codi_barri AS INTEGER)) AS neighborhood_code,
    coalesce(s.label, sexe) AS sex,
    coalesce(a.label, edat_1) AS age,
    timezone('UTC', timezone('Europe/Madrid', CAST(data_referencia AS TIMESTAMP))) AS date_start,
    CAST(valor AS BIGINT) AS people
FROM datastore_records
LEFT JOIN labels s ON s.desc_dimensio = 'SEXE' AND s.codi_dimensio = sexe
LEFT JOIN labels a ON a.desc_dimensio = 'EDAT_1' AND a.codi_dimensio = edat_1
WHERE regexp_full_match(codi_districte, '[0-9]{1,9}') AND regexp_full_match(codi_barri, '[0-9]{1,9}')
    AND regexp_full_match(valor, '[0-9]{1,9}')
    AND strftime(TRY_CAST(data_referencia AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = data_referencia
