-- uses: plant_panel, point_scores
SELECT geo, plant_id, category, n_months, last_quantity, period, score AS forecast
FROM (
    SELECT
        geo, plant_id, category, CAST(count(*) AS INT) AS n_months,
        arg_max(quantity, period) AS last_quantity, max(period) AS last_period
    FROM plant_panel
    GROUP BY ALL
)
JOIN point_scores USING (geo, plant_id, category)
WHERE period > last_period
