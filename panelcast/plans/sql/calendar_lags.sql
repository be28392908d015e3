-- uses: plant_panel
WITH histories AS (
    SELECT
        geo, plant_id, category, map(list(period), list(quantity)) AS known,
        arg_min(quantity, period) AS oldest
    FROM plant_panel
    GROUP BY ALL
),
found AS (
    SELECT
        geo, plant_id, category, period, quantity, oldest,
        [known[CAST(period - to_months(k) AS DATE)] FOR k IN [1, 3, 12]] AS lags
    FROM plant_panel JOIN histories USING (geo, plant_id, category)
)
SELECT
    geo, plant_id, category, period, quantity,
    coalesce(lags[1], oldest) AS lag_1,
    coalesce(lags[2], oldest) AS lag_3,
    coalesce(lags[3], oldest) AS lag_12,
    CAST(3 - list_count(lags) AS INT) AS n_fallbacks
FROM found
