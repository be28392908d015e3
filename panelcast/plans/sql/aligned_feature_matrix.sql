-- uses: basic_features
WITH levels AS (
    SELECT list_sort(list(DISTINCT geo)) AS geos, list_sort(list(DISTINCT category)) AS categories
    FROM basic_features
    WHERE split = 'train'
)
SELECT
    geo, plant_id, category, period, split, quantity AS label,
    list_concat(
        [year, month, lag_1, lag_3, lag_12],
        [CAST(geo = level AS DOUBLE) FOR level IN (SELECT geos FROM levels)],
        [CAST(category = level AS DOUBLE) FOR level IN (SELECT categories FROM levels)]
    ) AS features
FROM basic_features
