-- uses: plant_panel
WITH calendar AS (
    SELECT
        geo, plant_id, category, avg(quantity) AS mean, median(quantity) AS middle,
        CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
    FROM plant_panel
    GROUP BY geo, plant_id, category
)
SELECT
    geo, plant_id, category, period, quantity,
    last_value(quantity IGNORE NULLS) OVER (series ORDER BY period) AS forward_filled,
    last_value(quantity IGNORE NULLS) OVER (series ORDER BY period DESC) AS backward_filled,
    coalesce(quantity, mean) AS mean_filled,
    coalesce(quantity, middle) AS median_filled
FROM calendar LEFT JOIN plant_panel USING (geo, plant_id, category, period)
WINDOW series AS (PARTITION BY geo, plant_id, category)
