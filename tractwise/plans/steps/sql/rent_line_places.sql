SELECT
    export_id, line_no, distritos, nullif(distritos[1:5], '') AS municipality_code,
    nullif(distritos[6:7], '') AS district_code, nullif(distritos[9:], '') AS district_name
FROM rent_rows
