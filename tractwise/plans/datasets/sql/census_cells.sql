-- The lines of the census, those split already and those of whole files, with codes, English labels and counts.
-- uses: census_file_rows
SELECT
    *,
    CASE WHEN section_code IS NOT NULL THEN 'Sections' WHEN district_code IS NOT NULL THEN 'Districts'
        ELSE 'Municipality' END AS level,
    municipality_code || district_code || section_code AS section_id,
    concat_ws(
        ' ~ ',
        'Population',
        'Sex:' || nullif(sex, 'Total'),
        'Age:' || nullif(age, 'Total'),
        'Nationality:' || nullif(nationality, 'Total'),
        'Place of birth:' || nullif(birthplace, 'Total'),
        'Detailed place of birth:' || nullif(detailed_birthplace, 'Total')
    ) AS name
FROM (
    SELECT
        *,
        nullif(regexp_extract(location, '^[0-9]{2}'), '') AS province_code,
        nullif(regexp_extract(location, '^[0-9]{5}'), '') AS municipality_code,
        nullif(regexp_extract(location, '^[0-9]{5}([0-9]{2})', 1), '') AS district_code,
        nullif(regexp_extract(location, '^[0-9]{7}([0-9]{3})', 1), '') AS section_code,
        CASE sexo WHEN 'Hombre' THEN 'Males' WHEN 'Mujer' THEN 'Females' WHEN 'Ambos sexos' THEN 'Total'
            ELSE sexo END AS sex,
        replace(replace(replace(replace(replace(edad, 'De ', ''), ' años', ''), ' a ', '-'), ' y más', ''), '100',
            '>99')
            AS age,
        CASE nacionalidad WHEN 'Española' THEN 'Spanish' WHEN 'Extranjera' THEN 'Foreign'
            ELSE nacionalidad END AS nationality,
        CASE lugar_nacimiento WHEN 'España' THEN 'Spain' WHEN 'Extranjero' THEN 'Foreign country'
            ELSE lugar_nacimiento END AS birthplace,
        CASE relacion_nacimiento
            WHEN 'Mismo municipio' THEN 'Born in the same municipality'
            WHEN 'Distinto municipio de la misma provincia' THEN 'Born in a municipality of the same province'
            WHEN 'Distinta provincia de la misma comunidad'
                THEN 'Born in a municipality of the same autonomous community'
            WHEN 'Distinta comunidad' THEN 'Born in a municipality of another autonomous community'
            WHEN 'Nacido en el extranjero' THEN 'Born in another country'
            ELSE relacion_nacimiento END AS detailed_birthplace,
        CASE WHEN regexp_full_match(digits, '[+-]?[0-9]{1,12}') THEN CAST(digits AS BIGINT) END AS value
    FROM (
        SELECT
            *,
            coalesce(seccion_censal, secciones, municipios, provincias, total_nacional) AS location,
            translate(trim(total, ' '), '.,', '') AS digits
        FROM (
            SELECT *, 2021 + edition AS year, false AS from_file FROM census_rows
            UNION ALL BY NAME
            SELECT *, 2024 AS year, true AS from_file FROM census_file_rows
        )
    )
)
