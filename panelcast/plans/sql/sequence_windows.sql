-- uses: minmax_scaled_panel
SELECT
    geo, plant_id, category, period, split,
    min(period) OVER w AS first_period,
    list([quantity_scaled, n_sites_scaled, n_active_sites_scaled, month_scaled, quarter_scaled])
        OVER w AS inputs,
    quantity_scaled AS label
FROM minmax_scaled_panel
WINDOW w AS (
    PARTITION BY geo, plant_id, category ORDER BY period ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER w = 12
