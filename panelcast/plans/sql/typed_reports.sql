-- Every raw report with its typed values, which are null where invalid.
SELECT
    *,
    CASE
        WHEN regexp_full_match(mes_ano, '(0?[1-9]|1[0-2])/[0-9]{4}')
            AND right(mes_ano, 4) BETWEEN '1678' AND '2261'
        THEN CAST(try_strptime(mes_ano, '%m/%Y') AS DATE)
    END AS period,
    nullif(upper(regexp_replace(uf_procedencia, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS geo,
    CASE
        WHEN regexp_matches(upper(categoria), 'AVE|FRANGO|GALINHA|PERU|AVESTRUZ') THEN 'AVES'
        WHEN regexp_matches(upper(categoria), 'SUINO|LEITAO|SUÍNA') THEN 'SUÍNOS'
        WHEN regexp_matches(upper(categoria), 'BOVINO|NOVILHO|VACA|VITELO') THEN 'BOVINOS'
    END AS category,
    CASE
        WHEN regexp_matches(upper(categoria), 'BOVINO|NOVILHO|VACA|VITELO') THEN 'BOVINOS'
        WHEN regexp_matches(upper(categoria), 'SUINO|LEITAO|SUÍNA') THEN 'SUÍNOS'
        WHEN regexp_matches(upper(categoria), 'AVE|FRANGO|GALINHA|PERU|AVESTRUZ') THEN 'AVES'
    END AS first_category,
    TRY_CAST(regexp_extract(
        qtd, '^[\s\v\x85\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v\x85\pZ]*$', 1
    ) AS DOUBLE) AS number,
    CASE WHEN isfinite(number) THEN number END AS quantity
FROM slaughter_reports
