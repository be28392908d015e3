-- uses: lagged_panel
SELECT
    geo, plant_id, category, period, quantity, n_sites, n_active_sites, month, quarter,
    lag_1, lag_3, lag_12, mean_3, mean_6
FROM lagged_panel
