-- Every distinct measurable outline, with its points p and its exact area in square metres.
-- uses: section_geography
WITH outlines AS (
    SELECT DISTINCT municipality_code, district_code, section_code, geometry_etrs89 AS outline FROM section_geography
    WHERE regexp_full_match(
        regexp_replace(geometry_etrs89, ' *-?[0-9]+(\.[0-9]+)? +-?[0-9]+(\.[0-9]+)? *', '0 0', 'g'),
        'POLYGON \(\(0 0(,0 0){3,}\)\)'
    )
), rings AS (
    SELECT *, [
        CAST(regexp_split_to_array(trim(point), ' +') AS DECIMAL(19, 6)[])
        FOR point IN string_split(outline[11:-3], ',')
    ] AS p
    FROM outlines
)
SELECT *, abs(list_sum([p[i][1] * p[i + 1][2] - p[i + 1][1] * p[i][2] FOR i IN range(1, len(p))])) / 2 AS area
FROM rings WHERE p[1] = p[-1]
