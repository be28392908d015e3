-- The stored point model's score for every feature row, and for the month after each series ends.
-- uses: point_features, next_step_features, tree_nodes
WITH RECURSIVE walk AS (
    SELECT
        geo, plant_id, category, period,
        [n_sites, n_active_sites, month, quarter, lag_1, lag_3, lag_12, mean_3, std_3] AS inputs,
        unnest((SELECT list(tree_id) FROM stored_trees WHERE model_name = 'point')) AS tree_id,
        0 AS node
    FROM (FROM point_features UNION ALL BY NAME FROM next_step_features)
    UNION ALL
    SELECT
        geo, plant_id, category, period, inputs, tree_id,
        CASE
            WHEN coalesce(
                inputs[list_position([
                    'n_sites', 'n_active_sites', 'month', 'quarter', 'lag_1', 'lag_3', 'lag_12',
                    'mean_3', 'std_3'
                ], feature)],
                CAST(feature IN ('geo_' || geo, 'category_' || category) AS DOUBLE)
            ) < threshold
            THEN yes_node ELSE no_node
        END
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE feature IS NOT NULL
)
SELECT geo, plant_id, category, period, fsum(leaf_value) AS score
FROM walk JOIN tree_nodes USING (tree_id, node)
GROUP BY ALL
