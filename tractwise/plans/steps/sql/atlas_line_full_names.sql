-- uses: atlas_lines
SELECT export_id, line_no,
    concat(indicator, ' ~ Sex:' || sex, ' ~ Nationality:' || nationality, ' ~ Age:' || age_ranges) AS name
FROM atlas_lines
