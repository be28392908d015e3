-- uses: plant_panel
WITH pairs AS (
    SELECT DISTINCT
        run_id, period, model_name, category, quantity AS actual, quantity - q50 AS miss,
        CAST(date_diff('month', date_trunc('month', origin_month), period) AS INT) AS step
    FROM issued_forecasts f
    JOIN plant_panel p
        ON uf = geo AND f.plant_id = p.plant_id AND especie = category AND target_month = period
    WHERE isfinite(q50)
)
SELECT
    model_name, category, step, count(*) AS n_pairs,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    coalesce(100 * avg(abs(miss / nullif(actual, 0))), CAST('inf' AS DOUBLE)) AS mape,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2,
    avg(miss) AS bias
FROM pairs
GROUP BY model_name, category, step
