-- uses: point_features
WITH cells AS (
    SELECT
        category, period < DATE '2023-01-01' AS is_training,
        unnest(['quantity', 'lag_1', 'lag_3', 'lag_12', 'mean_3', 'std_3']) AS feature,
        round(unnest([quantity, lag_1, lag_3, lag_12, mean_3, std_3]), 4) AS value
    FROM point_features
),
shares AS (
    SELECT
        category, feature,
        count(*) FILTER (is_training) OVER pooled AS n_train,
        count(*) FILTER (NOT is_training) OVER pooled AS n_validation,
        count(*) FILTER (is_training) OVER (pooled ORDER BY value) AS train_below,
        count(*) FILTER (NOT is_training) OVER (pooled ORDER BY value) AS validation_below
    FROM cells
    WINDOW pooled AS (PARTITION BY category, feature)
)
SELECT
    category, feature, n_train, n_validation,
    max(abs(train_below / n_train - validation_below / n_validation)) AS distance
FROM shares
WHERE n_train > 0 AND n_validation > 0
GROUP BY ALL
