-- uses: typed_reports
SELECT
    geo, plant_id, category, period, fsum(counted) AS quantity, count(*) AS n_reports,
    fsum(counted) FILTER (is_first) AS initial_quantity,
    CAST(count(DISTINCT date_trunc('quarter', received_at)) FILTER (NOT is_first) AS INT)
        AS n_deliveries
FROM (
    SELECT *, coalesce(quantity, 0) AS counted, received_at < TIMESTAMP '2024-01-01' AS is_first
    FROM typed_reports
)
WHERE period IS NOT NULL AND geo IS NOT NULL AND category IS NOT NULL AND plant_id IS NOT NULL
GROUP BY geo, plant_id, category, period
