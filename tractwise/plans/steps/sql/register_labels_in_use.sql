-- uses: datastore_records
WITH labels AS (
    SELECT desc_dimensio, codi_dimensio, min(desc_valor_en) AS label FROM register_dictionary GROUP BY ALL
)
SELECT
    municipality_code, coalesce(s.label, sexe) AS sex, coalesce(a.label, edat_1) AS age, count(*) AS records,
    CAST(sum(TRY_CAST(regexp_extract(valor, '^[0-9]{1,9}$') AS BIGINT)) AS BIGINT) AS people
FROM datastore_records
LEFT JOIN labels s ON s.desc_dimensio = 'SEXE' AND s.codi_dimensio = sexe
LEFT JOIN labels a ON a.desc_dimensio = 'EDAT_1' AND a.codi_dimensio = edat_1
GROUP BY ALL
