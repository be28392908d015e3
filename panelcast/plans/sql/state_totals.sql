-- Head counts, reports and registry counts per month, state and species.
-- uses: typed_reports, registry_counts
SELECT
    period, CAST(year(period) AS INT) AS year, geo, category,
    coalesce(fsum(quantity), 0) AS quantity,
    coalesce(max(n_sites), 0) AS n_sites,
    coalesce(max(n_active_sites), 0) AS n_active_sites,
    count(*) AS n_reports
FROM typed_reports LEFT JOIN registry_counts USING (geo)
WHERE period IS NOT NULL AND geo IS NOT NULL AND category IS NOT NULL
GROUP BY period, geo, category
