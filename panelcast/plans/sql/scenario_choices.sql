-- uses: clean_facts
SELECT
    dimension, choice,
    CAST(row_number() OVER (PARTITION BY dimension ORDER BY choice) AS INT) AS position,
    row_number() OVER (PARTITION BY dimension ORDER BY choice <> preferred, choice) = 1 AS is_default
FROM (
    SELECT 'geo' AS dimension, geo AS choice, 'MT' AS preferred FROM clean_facts
    UNION
    SELECT 'category', category, 'BOVINOS' FROM clean_facts
)
WHERE choice IS NOT NULL
