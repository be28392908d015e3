-- uses: plant_panel
SELECT *, lag(quantity) OVER (PARTITION BY geo, plant_id, category ORDER BY year) AS lag_1
FROM (
    SELECT geo, plant_id, category, make_date(year, 1, 1) AS period, year, fsum(quantity) AS quantity
    FROM plant_panel
    GROUP BY geo, plant_id, category, year
)
QUALIFY lag_1 IS NOT NULL
