-- uses: forecast_pairs
WITH shared AS (
    SELECT *, count(DISTINCT model_name) OVER (PARTITION BY geo, plant_id, category) AS n_models
    FROM forecast_pairs
    QUALIFY n_models > 1 AND n_models = count(*) OVER (PARTITION BY geo, plant_id, category, period)
),
scored AS (
    SELECT
        geo, plant_id, category, n_models, model_name, count(*) AS n_months,
        sqrt(avg(miss * miss)) AS rmse
    FROM shared
    GROUP BY ALL
)
SELECT
    geo, plant_id, category, CAST(n_models AS INT) AS n_models, CAST(n_months AS INT) AS n_months,
    model_name, rmse, lead(model_name) OVER w AS runner_up, lead(rmse) OVER w AS runner_up_rmse
FROM scored
WINDOW w AS (PARTITION BY geo, plant_id, category ORDER BY round(rmse, 4), model_name)
QUALIFY row_number() OVER w = 1
