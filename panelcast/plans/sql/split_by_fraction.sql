-- uses: plant_panel
SELECT
    geo, plant_id, category, period, position,
    CASE WHEN position > n - n // 5 THEN 'test' ELSE 'train' END AS tree_split,
    CASE WHEN position <= 4 * n // 5 THEN 'train' ELSE 'validation' END AS sequence_split
FROM (
    SELECT
        *, row_number() OVER (ORDER BY period, geo, plant_id, category) AS position,
        count(*) OVER () AS n
    FROM plant_panel
)
