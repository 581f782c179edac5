-- The values whose quantiles are estimated.
-- uses: atlas_lines
SELECT indicator, year, section_id, min(value) AS value
FROM atlas_lines
WHERE level = 'Sections' AND age_ranges IS NULL AND nationality IS NULL AND coalesce(sex, 'Total') = 'Total'
    AND value IS NOT NULL
GROUP BY ALL
