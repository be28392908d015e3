SELECT
    series_key, search_id, trial_id,
    count(*) OVER (PARTITION BY series_key, search_id) AS n_trials,
    round(score, 4) AS best_score_rmse,
    tree_params.*
FROM search_trials
WHERE model_name = 'trees' AND trial_status = 'COMPLETED' AND series_key IS NOT NULL
    AND isfinite(score)
QUALIFY row_number() OVER (PARTITION BY series_key ORDER BY search_id DESC, score, trial_id) = 1
