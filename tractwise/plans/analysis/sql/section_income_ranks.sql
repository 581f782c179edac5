-- uses: incomes
SELECT
    section_id, year, net_income,
    rank() OVER (PARTITION BY year ORDER BY net_income DESC) AS national_rank,
    rank() OVER (PARTITION BY year, municipality_code ORDER BY net_income DESC) AS municipal_rank,
    CAST(1 + 10 * (rank() OVER (PARTITION BY year ORDER BY net_income) - 1) // count(*) OVER (PARTITION BY year)
        AS INTEGER)
        AS national_decile
FROM incomes
WHERE level = 'Sections'
