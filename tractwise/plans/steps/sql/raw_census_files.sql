-- uses: scanned_lines
SELECT
    CAST(export_id AS VARCHAR) AS export,
    nullif(fields[list_position(header, 'Sección censal')], '') AS seccion_censal,
    nullif(fields[list_position(header, 'Total Nacional')], '') AS total_nacional,
    nullif(fields[list_position(header, 'Provincias')], '') AS provincias,
    nullif(fields[list_position(header, 'Municipios')], '') AS municipios,
    nullif(fields[list_position(header, 'Secciones')], '') AS secciones,
    nullif(fields[list_position(header, 'Sexo')], '') AS sexo,
    nullif(fields[list_position(header, 'Edad (grupos quinquenales)')], '') AS edad,
    nullif(fields[list_position(header, 'Nacionalidad (española/extranjera)')], '') AS nacionalidad,
    nullif(fields[list_position(header, 'Lugar de nacimiento (España/extranjero)')], '') AS lugar_nacimiento,
    nullif(fields[list_position(header, 'Relación entre lugar de nacimiento y lugar de residencia')], '')
        AS relacion_nacimiento,
    nullif(fields[list_position(header, 'Total')], '') AS total,
    CASE WHEN reason IS NOT NULL THEN line END AS broken_line,
    reason
FROM scanned_lines
WHERE dataset = 'census'
