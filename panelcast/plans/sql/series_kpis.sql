-- uses: plant_panel, current_forecasts
WITH histories AS (
    SELECT geo, plant_id, category, max(period) AS last_period, list(quantity ORDER BY period) AS y
    FROM plant_panel
    GROUP BY ALL
)
SELECT
    model_name, geo, plant_id, category,
    arg_max(q50, period) AS final_forecast,
    100 * (final_forecast - y[1]) / nullif(y[1], 0) AS growth_pct,
    first(period ORDER BY q50 DESC, period) AS peak_period,
    y[-1] AS latest_actual,
    100 * (y[-1] - y[-2]) / nullif(y[-2], 0) AS recent_change_pct
FROM current_forecasts JOIN histories USING (geo, plant_id, category)
WHERE period > last_period
GROUP BY model_name, geo, plant_id, category, y
