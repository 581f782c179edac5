-- Forty half-sweeps: the even ones fit the sections and the odd ones the municipalities' age bands.
-- uses: census_lines
WITH RECURSIVE figures AS (
    SELECT level, municipality_code, district_code, section_id, year, edad, min(value) AS people
    FROM census_lines WHERE sexo = 'Ambos sexos' AND edad IS NOT NULL GROUP BY ALL HAVING people > 0
), fitted AS (
    SELECT
        0 AS step, b.municipality_code, b.section_id, b.edad, b.people AS base_count, s.people AS section_target,
        m.people AS band_target, CAST(b.people AS DOUBLE) AS estimate
    FROM figures b
    JOIN figures s ON s.section_id = b.section_id AND s.edad = 'Total'
    JOIN figures m ON m.level = 'Municipality' AND m.municipality_code = b.municipality_code AND m.edad = b.edad
        AND m.year = s.year
    WHERE b.edad <> 'Total' AND b.year = (SELECT min(year) FROM census_lines)
        AND s.year = (SELECT max(year) FROM census_lines)
    UNION ALL
    SELECT
        step + 1, municipality_code, section_id, edad, base_count, section_target, band_target,
        CASE WHEN step % 2 = 0 THEN estimate * section_target / sum(estimate) OVER (PARTITION BY section_id)
            ELSE estimate * band_target / sum(estimate) OVER (PARTITION BY municipality_code, edad) END
    FROM fitted WHERE step < 40
)
SELECT section_id, edad, base_count, estimate FROM fitted WHERE step = 40
