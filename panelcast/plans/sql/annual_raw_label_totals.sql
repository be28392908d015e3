-- uses: typed_reports
SELECT
    CAST(year(period) AS INT) AS year, categoria AS raw_category,
    coalesce(fsum(quantity), 0) AS quantity
FROM typed_reports
WHERE period IS NOT NULL AND categoria <> ''
GROUP BY ALL
