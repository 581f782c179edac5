-- uses: parsed_numbers
SELECT
    *,
    nullif(community[1:2], '') AS community_code,
    CAST(periodo[1:4] AS INTEGER) AS year,
    CASE periodo[5:] WHEN 'QI' THEN 1 WHEN 'QII' THEN 2 WHEN 'QIII' THEN 3 WHEN 'QIV' THEN 4 END AS quarter
FROM house_price_rows LEFT JOIN parsed_numbers USING (total)
WHERE regexp_matches(periodo, '^[0-9]{4}')
