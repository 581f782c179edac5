-- Every figure of the atlas and the price indices that reads as a Spanish-style number.
SELECT total, CAST(replace(plain, ',', '.') AS DECIMAL(22, 6)) AS exact,
    CAST(replace(plain, ',', '.') AS DOUBLE) + 0 AS value
FROM (
    SELECT total, replace(trim(total, ' '), '.', '') AS plain
    FROM (
        SELECT total FROM atlas_rows
        UNION SELECT total FROM rent_rows
        UNION SELECT total FROM house_price_rows
        UNION SELECT total FROM cpi_rows
    )
)
WHERE regexp_full_match(plain, '[+-]?[0-9]{1,15}(,[0-9]{1,6})?')
