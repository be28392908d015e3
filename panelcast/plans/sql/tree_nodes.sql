-- One row per node of the stored trees, with its 0-based position.
SELECT tree_id, model_name, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
FROM stored_trees
