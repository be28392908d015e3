-- uses: tuning_report_scan
WITH newest AS (
    SELECT *
    FROM tuning_report_scan JOIN tuning_reports USING (tuning_id)
    WHERE task = 'abate_animais'
    QUALIFY row_number() OVER (PARTITION BY series_key ORDER BY written_at DESC, tuning_id DESC) = 1
)
SELECT
    request_id, series_key, tuning_id,
    coalesce(
        n.n_estimators, n.learning_rate, n.max_depth, n.subsample, n.colsample_bytree, n.gamma,
        n.min_child_weight
    ) IS NOT NULL AS tuned,
    best_score_rmse AS validation_rmse,
    coalesce(n.n_estimators, 500) AS n_estimators,
    coalesce(n.learning_rate, 0.05) AS learning_rate,
    coalesce(n.max_depth, 5) AS max_depth,
    coalesce(n.subsample, 0.8) AS subsample,
    coalesce(n.colsample_bytree, 0.7) AS colsample_bytree,
    coalesce(n.gamma, 0) AS gamma,
    coalesce(n.min_child_weight, 1) AS min_child_weight
FROM (SELECT request_id, concat_ws('_', uf, plant_id, especie) AS series_key FROM forecast_requests)
LEFT JOIN newest n USING (series_key)
