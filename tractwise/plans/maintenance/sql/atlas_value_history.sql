-- uses: atlas_lines
WITH landings AS (
    SELECT
        struct_pack(table_no, municipality_code, district_code, section_code, year, indicator, sex, age_ranges,
            nationality) AS cell,
        landed_at, min(value) AS value
    FROM atlas_lines GROUP BY ALL
), changes AS (
    SELECT * FROM landings
    WINDOW in_time AS (PARTITION BY cell ORDER BY landed_at)
    QUALIFY row_number() OVER in_time = 1 OR value IS DISTINCT FROM lag(value) OVER in_time
)
SELECT
    cell.*, CAST(row_number() OVER in_time AS INTEGER) AS version, value, landed_at AS valid_from,
    lead(landed_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cell ORDER BY landed_at)
