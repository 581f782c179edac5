-- Tries every square of an outline's bounding box against every edge, taking the part of the square below the edge.
-- uses: known_populations, section_outlines
WITH chosen AS (
    SELECT *, [q[1]::VARCHAR::DOUBLE FOR q IN p] AS xs, [q[2]::VARCHAR::DOUBLE FOR q IN p] AS ys
    FROM section_outlines WHERE area > 0
    WINDOW by_size AS (PARTITION BY municipality_code, district_code, section_code ORDER BY area DESC, outline)
    QUALIFY row_number() OVER by_size = 1
), edges AS (
    SELECT
        municipality_code, district_code, section_code, area, grid_x, grid_y,
        xs[i] - 100 * grid_x AS x, xs[i + 1] - 100 * grid_x AS next_x,
        ys[i] - 100 * grid_y AS y, (ys[i + 1] - ys[i]) / (xs[i + 1] - xs[i]) AS slope,
        least(greatest(x, 0), 100) AS from_x, least(greatest(next_x, 0), 100) AS to_x,
        y + least(slope * (from_x - x), slope * (to_x - x)) AS bottom,
        y + greatest(slope * (from_x - x), slope * (to_x - x)) AS top,
        least(greatest(bottom, 0), 100) AS low, least(greatest(top, 0), 100) AS high
    FROM
        chosen,
        unnest(generate_series(floor(list_min(xs) / 100)::BIGINT, floor(list_max(xs) / 100)::BIGINT)) AS gx(grid_x),
        unnest(generate_series(floor(list_min(ys) / 100)::BIGINT, floor(list_max(ys) / 100)::BIGINT)) AS gy(grid_y),
        unnest(range(1, len(xs))) AS corners(i)
    WHERE xs[i] <> xs[i + 1]
), shared AS (
    SELECT
        municipality_code, district_code, section_code, area, grid_x, grid_y,
        abs(sum((to_x - from_x) * CASE
            WHEN high > low THEN ((high - low) * (high + low) / 2 + 100 * (top - high)) / (top - bottom) ELSE low
        END)) AS overlap
    FROM edges GROUP BY ALL
)
SELECT
    year, grid_x, grid_y, count(*) AS sections, sum(overlap) AS covered_m2,
    sum(population * overlap / area) AS population
FROM shared JOIN known_populations USING (municipality_code, district_code, section_code)
WHERE overlap >= 0.01
GROUP BY ALL
