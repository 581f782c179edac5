-- uses: section_indicators_load, electricity_use_load
SELECT
    section_id, min(personas) AS personas, min(edad_media) AS edad_media, min(pct_titulados) AS pct_titulados,
    min(pct_paro) AS pct_paro, min(viviendas) AS viviendas, min(pct_alquiler) AS pct_alquiler,
    min(p10) AS kwh_p10, min(p25) AS kwh_p25, min(p50) AS kwh_p50, min(p75) AS kwh_p75, min(p90) AS kwh_p90
FROM (SELECT * FROM section_indicators_load UNION ALL BY NAME SELECT * FROM electricity_use_load)
WHERE section_id IS NOT NULL
GROUP BY section_id
