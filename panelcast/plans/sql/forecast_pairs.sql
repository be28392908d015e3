-- Each forecast in force beside its actual.
-- uses: current_forecasts, plant_panel
SELECT current_forecasts.*, quantity AS actual, quantity - q50 AS miss
FROM current_forecasts JOIN plant_panel USING (geo, plant_id, category, period)
