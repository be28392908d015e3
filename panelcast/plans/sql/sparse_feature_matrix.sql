-- uses: basic_features
WITH levels AS (
    SELECT
        coalesce(list_sort(list(DISTINCT geo)), []) AS geos,
        coalesce(list_sort(list(DISTINCT plant_id)), []) AS plants,
        coalesce(list_sort(list(DISTINCT category)), []) AS categories
    FROM basic_features
    WHERE split = 'train'
),
flagged AS (
    SELECT
        basic_features.*,
        5 + len(geos) + len(plants) + len(categories) AS n_features,
        [
            place FOR place IN [
                4 + list_position(geos, geo),
                4 + len(geos) + list_position(plants, plant_id),
                4 + len(geos) + len(plants) + list_position(categories, category)
            ] IF place IS NOT NULL
        ] AS flags
    FROM basic_features, levels
)
SELECT
    geo, plant_id, category, period, split, quantity AS label,
    CAST(n_features AS INTEGER) AS n_features,
    CAST(list_concat([0, 1, 2, 3, 4], flags) AS INTEGER[]) AS positions,
    list_concat([year, month, lag_1, lag_3, lag_12], [1 FOR flag IN flags]) AS entries
FROM flagged
