SELECT
    model_name, uf AS geo, plant_id, especie AS category, target_month AS period, run_id,
    CAST(date_diff('month', date_trunc('month', origin_month), date_trunc('month', target_month))
        AS INT) AS step,
    CASE WHEN isfinite(q05) THEN q05 END AS q05,
    q50,
    CASE WHEN isfinite(q95) THEN q95 END AS q95
FROM issued_forecasts
WHERE isfinite(q50)
QUALIFY row_number() OVER (
    PARTITION BY model_name, uf, plant_id, especie, target_month ORDER BY issued_at DESC, run_id DESC
) = 1
