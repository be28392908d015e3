-- uses: lagged_panel
SELECT
    geo, plant_id, category, period, quantity, year, month, lag_1, lag_3, lag_12,
    CASE WHEN period < DATE '2023-01-01' THEN 'train' ELSE 'validation' END AS split
FROM lagged_panel
