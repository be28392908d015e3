-- uses: split_last_n, current_forecasts
SELECT
    geo, plant_id, category, period, 'forecast' AS segment, model_name AS source, q50 AS value,
    q05 AS lower, q95 AS upper
FROM current_forecasts
UNION ALL
SELECT geo, plant_id, category, period, split, 'actual', quantity, NULL, NULL FROM split_last_n
