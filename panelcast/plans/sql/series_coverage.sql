-- uses: plant_panel
SELECT
    geo, plant_id, category, min(period) AS first_period, max(period) AS last_period,
    CAST(count(*) AS INT) AS n_months,
    CAST(date_diff('month', min(period), max(period)) + 1 - count(*) AS INT) AS n_missing,
    CAST(coalesce(max(date_diff('month', previous, period)) - 1, 0) AS INT) AS longest_gap,
    CASE
        WHEN count(*) < 13 THEN 'short'
        WHEN max(period) < DATE '2023-01-01' THEN 'no_validation'
        WHEN count(*) FILTER (period < DATE '2023-01-01') < 13 THEN 'no_training'
        ELSE 'tunable'
    END AS status
FROM (
    SELECT *, lag(period) OVER (PARTITION BY geo, plant_id, category ORDER BY period) AS previous
    FROM plant_panel
)
GROUP BY geo, plant_id, category
