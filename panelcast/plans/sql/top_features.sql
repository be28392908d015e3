SELECT
    model_name, feature,
    CAST(row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC, feature) AS INT) AS place,
    n_splits, mean_gain,
    mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_name), 0) AS importance
FROM (
    SELECT model_name, node.feature, count(*) AS n_splits, avg(node.gain) AS mean_gain
    FROM (SELECT model_name, unnest(nodes) AS node FROM stored_trees)
    WHERE node.feature IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
