WITH tasks AS (
    SELECT
        tuning_id,
        unnest(json_keys(report)) AS task, unnest(json_extract(report, '$.*')) AS members
    FROM (SELECT tuning_id, TRY_CAST(report_json AS JSON) AS report FROM tuning_reports)
),
entries AS (
    SELECT
        tuning_id, task,
        unnest(json_keys(members)) AS series_key, unnest(json_extract(members, '$.*')) AS entry,
        generate_subscripts(json_keys(members), 1) AS position
    FROM tasks
)
SELECT
    tuning_id, task, series_key,
    CAST(entry ->> '$.best_score_rmse' AS DOUBLE) AS best_score_rmse,
    CAST(entry ->> '$.best_params.n_estimators' AS INT) AS n_estimators,
    CAST(entry ->> '$.best_params.learning_rate' AS DOUBLE) AS learning_rate,
    CAST(entry ->> '$.best_params.max_depth' AS INT) AS max_depth,
    CAST(entry ->> '$.best_params.subsample' AS DOUBLE) AS subsample,
    CAST(entry ->> '$.best_params.colsample_bytree' AS DOUBLE) AS colsample_bytree,
    CAST(entry ->> '$.best_params.gamma' AS DOUBLE) AS gamma,
    CAST(entry ->> '$.best_params.min_child_weight' AS INT) AS min_child_weight
FROM entries
QUALIFY position = max(position) OVER (PARTITION BY tuning_id, task, series_key)
