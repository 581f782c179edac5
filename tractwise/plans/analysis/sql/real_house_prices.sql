-- uses: house_price_index, general_prices
SELECT *, real_index / max(real_index) OVER (PARTITION BY province_code ORDER BY year, quarter) AS peak_ratio
FROM (
    SELECT province_code, year, quarter, whole_market, price_index, 100 * whole_market / price_index AS real_index
    FROM house_price_index
    JOIN (
        SELECT year, (month + 2) // 3 AS quarter, CAST(sum(price) AS DOUBLE) / count(*) AS price_index
        FROM general_prices GROUP BY ALL
    ) USING (year, quarter)
    WHERE province_code IS NOT NULL AND whole_market > 0
)
