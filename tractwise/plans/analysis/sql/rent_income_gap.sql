-- uses: district_rents, incomes
WITH districts AS (
    SELECT * FROM district_rents JOIN incomes USING (municipality_code, district_code, year)
    WHERE level = 'Districts' AND rental_index > 0 AND net_income > 0 AND year >= 2015
)
SELECT *, rent_ratio / income_ratio AS pressure
FROM (
    SELECT
        municipality_code, district_code, n.year, n.rental_index / b.rental_index AS rent_ratio,
        n.net_income / b.net_income AS income_ratio
    FROM districts n JOIN districts b USING (municipality_code, district_code)
    WHERE b.year = 2015
)
