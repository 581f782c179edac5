-- uses: rent_lines
SELECT
    municipality_code, year, count(*) AS districts, count(exact) AS reporting,
    CAST(sum(exact) AS DOUBLE) / count(exact) AS rental_index
FROM (
    SELECT * FROM rent_lines
    QUALIFY row_number() OVER (
        PARTITION BY municipality_code, district_code, year ORDER BY landed_at DESC, export_id DESC, line_no DESC
    ) = 1
)
GROUP BY ALL
