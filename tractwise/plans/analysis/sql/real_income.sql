-- uses: incomes, general_prices
WITH deflated AS (
    SELECT
        level, municipality_code, district_code, section_code, year, net_income, price_index,
        100 * net_income / price_index AS real_income
    FROM incomes
    LEFT JOIN (SELECT year, CAST(sum(price) AS DOUBLE) / count(*) AS price_index FROM general_prices GROUP BY year)
        USING (year)
)
SELECT n.*, n.real_income / nullif(p.real_income, 0) AS real_ratio
FROM deflated n
LEFT JOIN deflated p ON p.municipality_code = n.municipality_code AND p.year = n.year - 1
    AND p.district_code IS NOT DISTINCT FROM n.district_code AND p.section_code IS NOT DISTINCT FROM n.section_code
