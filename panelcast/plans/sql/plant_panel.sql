-- uses: typed_reports, registry_counts
SELECT
    geo, plant_id, category, period, CAST(year(period) AS INT) AS year,
    coalesce(fsum(quantity), 0) AS quantity,
    coalesce(max(n_sites), 0) AS n_sites,
    coalesce(max(n_active_sites), 0) AS n_active_sites
FROM typed_reports LEFT JOIN registry_counts USING (geo)
WHERE period IS NOT NULL AND geo IS NOT NULL AND category IS NOT NULL AND plant_id IS NOT NULL
GROUP BY geo, plant_id, category, period
