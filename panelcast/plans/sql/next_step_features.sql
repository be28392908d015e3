-- uses: plant_panel
WITH aged AS (
    SELECT
        *,
        CAST(max(period) OVER series + INTERVAL 1 MONTH AS DATE) AS upcoming,
        row_number() OVER (series ORDER BY period DESC) AS from_end
    FROM plant_panel
    WINDOW series AS (PARTITION BY geo, plant_id, category)
),
dated AS (
    SELECT * EXCLUDE (period), date_diff('month', period, upcoming) AS age FROM aged
)
SELECT
    geo, plant_id, category, upcoming AS period,
    CAST(month(upcoming) AS INT) AS month, CAST(quarter(upcoming) AS INT) AS quarter,
    n_sites, n_active_sites,
    coalesce(max(quantity) FILTER (age = 1), arg_max(quantity, age)) AS lag_1,
    coalesce(max(quantity) FILTER (age = 3), arg_max(quantity, age)) AS lag_3,
    coalesce(max(quantity) FILTER (age = 12), arg_max(quantity, age)) AS lag_12,
    avg(quantity) FILTER (from_end <= 3) AS mean_3,
    coalesce(stddev_samp(quantity) FILTER (from_end <= 3), 0) AS std_3,
    CASE WHEN count(*) >= 12 THEN max(quantity) FILTER (from_end = 3) END AS row_lag_3,
    max(quantity) FILTER (from_end = 12) AS row_lag_12,
    CASE WHEN count(*) >= 12 THEN avg(quantity) FILTER (from_end <= 6) END AS mean_6
FROM dated
GROUP BY geo, plant_id, category, upcoming, n_sites, n_active_sites
