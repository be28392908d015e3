-- uses: annual_base
SELECT
    make_date(year, 1, 1) AS period,
    max(quantity) FILTER (category = 'BOVINOS') AS bovinos,
    max(quantity) FILTER (category = 'SUÍNOS') AS suinos,
    max(quantity) FILTER (category = 'AVES') AS aves
FROM annual_base
GROUP BY year
