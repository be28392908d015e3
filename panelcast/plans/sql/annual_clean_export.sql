-- uses: typed_reports
SELECT
    CAST(year(period) AS INT) AS year, first_category AS category,
    coalesce(fsum(quantity), 0) AS quantity
FROM typed_reports
WHERE period IS NOT NULL AND first_category IS NOT NULL
GROUP BY ALL
