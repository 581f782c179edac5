-- uses: income_atlas
SELECT level, municipality_code, municipality_name, district_code, section_code, year, english AS name, value
FROM income_atlas
JOIN (VALUES
    ('Tamaño medio del hogar', 'Average size of households'),
    ('Fuente de ingreso: otras prestaciones', 'Source:Other benefits ~ Average per person gross income'),
    ('Fuente de ingreso: otros ingresos', 'Source:Other incomes ~ Average per person gross income'),
    ('Fuente de ingreso: pensiones', 'Source:Pension ~ Average per person gross income'),
    ('Fuente de ingreso: prestaciones por desempleo', 'Source:Unemployment benefits ~ Average per person gross income'),
    ('Fuente de ingreso: salario', 'Source:Salary ~ Average per person gross income'),
    ('Porcentaje de hogares unipersonales', 'Percentage of single-person households')
) AS translations(name, english) USING (name)
