SELECT
    export_id, line_no, landed_at, table_no, municipalities AS municipality, distritos AS district,
    secciones AS section,
    indicator, sex, age_ranges AS age, nationality, periodo AS period, total AS figure
FROM atlas_rows
