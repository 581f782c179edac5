-- uses: price_lines
WITH figures AS (
    SELECT clases, tipo_de_dato, year, month, year * 12 + month AS serial, min(value) AS value FROM price_lines
    GROUP BY ALL
), indices AS (
    SELECT * FROM figures WHERE tipo_de_dato = 'Índice' AND value > 0
)
SELECT *, coalesce(abs(computed_rate - published_rate) > 0.06, false) AS suspect
FROM (
    SELECT i.clases, i.year, i.month, lag_months, 100 * (i.value - e.value) / e.value AS computed_rate,
        p.value AS published_rate
    FROM (SELECT *, unnest([1, 12]) AS lag_months, unnest(['Variación mensual', 'Variación anual']) AS rate
        FROM indices) i
    LEFT JOIN indices e ON e.clases = i.clases AND e.serial = i.serial - lag_months
    LEFT JOIN figures p ON p.clases = i.clases AND p.serial = i.serial AND p.tipo_de_dato = rate
)
