-- uses: plant_panel
SELECT
    geo, plant_id, category, CAST(month(period) AS INT) AS month, CAST(count(*) AS INT) AS n_years,
    avg(quantity) AS mean_quantity, avg(quantity) / nullif(max(overall), 0) AS seasonal_index
FROM (
    SELECT *, avg(quantity) OVER (PARTITION BY geo, plant_id, category) AS overall FROM plant_panel
)
GROUP BY ALL
