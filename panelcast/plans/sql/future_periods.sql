-- uses: plant_panel
SELECT
    geo, plant_id, category, CAST(ahead AS INT) AS step,
    CAST(last_period + to_months(ahead) AS DATE) AS period,
    CAST(year(period) AS INT) AS year,
    CAST(quarter(period) AS INT) AS quarter,
    CAST(month(period) AS INT) AS month,
    CAST(week(period) AS INT) AS week,
    CAST(isodow(period) - 1 AS INT) AS weekday
FROM (
    SELECT geo, plant_id, category, max(period) AS last_period, unnest(range(1, 37)) AS ahead
    FROM plant_panel
    GROUP BY geo, plant_id, category
)
