-- uses: scanned_lines
SELECT
    CAST(export_id AS VARCHAR) AS export,
    nullif(fields[list_position(header, 'cpro')], '') AS cpro,
    nullif(fields[list_position(header, 'cmun')], '') AS cmun,
    nullif(fields[list_position(header, 'dist')], '') AS dist,
    nullif(fields[list_position(header, 'secc')], '') AS secc,
    nullif(fields[list_position(header, 'nombre')], '') AS nombre,
    nullif(fields[list_position(header, 'personas')], '') AS personas,
    nullif(fields[list_position(header, 'edad_media')], '') AS edad_media,
    nullif(fields[list_position(header, 'pct_titulados')], '') AS pct_titulados,
    nullif(fields[list_position(header, 'pct_paro')], '') AS pct_paro,
    nullif(fields[list_position(header, 'viviendas')], '') AS viviendas,
    nullif(fields[list_position(header, 'pct_alquiler')], '') AS pct_alquiler,
    CASE WHEN reason IS NOT NULL THEN line END AS broken_line,
    reason
FROM scanned_lines
WHERE dataset = 'indicators'
