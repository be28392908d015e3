-- Panel rows from each series' 13th on, with the features of all tree models.
-- uses: plant_panel
SELECT
    *,
    CAST(month(period) AS INT) AS month,
    CAST(quarter(period) AS INT) AS quarter,
    lag(quantity, 1) OVER w AS lag_1,
    lag(quantity, 3) OVER w AS lag_3,
    lag(quantity, 12) OVER w AS lag_12,
    avg(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3,
    avg(quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS mean_6,
    stddev_samp(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS std_3
FROM plant_panel
WINDOW w AS (PARTITION BY geo, plant_id, category ORDER BY period)
QUALIFY lag_12 IS NOT NULL
