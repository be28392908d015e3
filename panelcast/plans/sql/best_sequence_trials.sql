WITH RECURSIVE winners AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_trials
    FROM search_trials
    WHERE model_name = 'sequence' AND trial_status = 'COMPLETED' AND isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY score, trial_id) = 1
),
chains AS (
    SELECT search_id, parent_trial_id, [trial_id] AS lineage FROM winners
    UNION ALL
    SELECT c.search_id, t.parent_trial_id, list_prepend(t.trial_id, c.lineage)
    FROM chains c
    JOIN search_trials t ON t.trial_id = c.parent_trial_id AND t.search_id = c.search_id
    WHERE NOT list_contains(c.lineage, t.trial_id)
)
SELECT search_id, n_trials, trial_id, score, epochs, net_params.*, lineage
FROM winners JOIN chains USING (search_id)
QUALIFY len(lineage) = max(len(lineage)) OVER (PARTITION BY search_id)
