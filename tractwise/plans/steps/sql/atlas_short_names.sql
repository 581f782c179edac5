-- uses: atlas_line_full_names
SELECT
    name, count(*) AS lines,
    array_to_string([part FOR part IN string_split(name, ' ~ ')
        IF part NOT IN ('Sex:Total', 'Nationality:Total', 'Age:Total')], ' ~ ')
        AS short_name
FROM atlas_line_full_names
GROUP BY name
