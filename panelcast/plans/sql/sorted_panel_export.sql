-- uses: plant_panel
SELECT
    row_number() OVER (ORDER BY geo, plant_id, category, period) AS position,
    geo, plant_id, category, period, concat_ws('_', geo, plant_id, category) AS series_key, quantity
FROM plant_panel
