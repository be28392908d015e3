-- uses: plant_panel
SELECT
    geo, plant_id, category, CAST(count(*) AS INT) AS n_months, avg(quantity) AS mean_quantity,
    CASE WHEN count(*) > 1 THEN regr_slope(quantity, 12 * year + month(period)) END AS slope,
    1200 * slope / nullif(mean_quantity, 0) AS yearly_growth_pct
FROM plant_panel
GROUP BY geo, plant_id, category
