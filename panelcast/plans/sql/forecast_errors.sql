-- uses: forecast_pairs
SELECT
    model_name, geo, plant_id, category, count(*) AS n_pairs,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    coalesce(100 * avg(abs(miss / nullif(actual, 0))), CAST('inf' AS DOUBLE)) AS mape,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM forecast_pairs
GROUP BY model_name, geo, plant_id, category
