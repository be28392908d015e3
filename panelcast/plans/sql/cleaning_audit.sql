-- uses: typed_reports
SELECT
    categoria AS raw_category, category, first_category,
    CASE
        WHEN regexp_matches(folded, 'AVE|FRANGO|GALINHA|PERU|AVESTRUZ') THEN 'AVES'
        WHEN regexp_matches(folded, 'SUINO|LEITAO|SUINA') THEN 'SUÍNOS'
        WHEN regexp_matches(folded, 'BOVINO|NOVILHO|VACA|VITELO') THEN 'BOVINOS'
    END AS folded_category,
    count(*) AS n_rows,
    count(*) FILTER (period IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL) AS n_kept
FROM (SELECT *, upper(strip_accents(categoria)) AS folded FROM typed_reports)
GROUP BY ALL
