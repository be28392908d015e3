-- uses: plant_panel
SELECT
    geo, plant_id, category, period, quantity,
    CAST(row_number() OVER (PARTITION BY geo, plant_id, category ORDER BY period DESC) AS INT)
        AS from_end,
    CASE WHEN from_end <= 12 THEN 'test' ELSE 'train' END AS split
FROM plant_panel
