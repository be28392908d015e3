-- uses: category_series, current_forecasts
WITH histories AS (
    SELECT category, max(period) AS last_period, list(quantity ORDER BY period) AS y
    FROM category_series
    GROUP BY category
),
totals AS (
    SELECT category, period, fsum(q50) AS forecast
    FROM current_forecasts
    WHERE model_name = 'trees'
    GROUP BY ALL
),
figures AS (
    SELECT
        category, y[-1] AS latest, arg_max(forecast, period) AS projection,
        first(period ORDER BY forecast DESC, period) AS peak_period,
        round(100 * (projection - y[1]) / nullif(y[1], 0), 1) AS long_run,
        round(100 * (y[-1] - y[-2]) / nullif(y[-2], 0), 1) AS recent
    FROM totals JOIN histories USING (category)
    WHERE period > last_period
    GROUP BY category, y
)
SELECT
    category,
    printf('%.2f', round(projection / 1e6, 2)) AS projection_millions,
    CASE WHEN long_run = 0 THEN '0.0%' ELSE printf('%+.1f%%', long_run) END AS growth,
    CASE WHEN long_run < 0 THEN 'negative' WHEN long_run >= 0 THEN 'positive' END AS growth_type,
    peak_period,
    printf('%.2f', round(latest / 1e6, 2)) AS current_millions,
    CASE WHEN recent = 0 THEN '0.0%' ELSE printf('%+.1f%%', recent) END AS recent_change,
    CASE WHEN recent < 0 THEN 'negative' WHEN recent >= 0 THEN 'positive' END AS recent_type
FROM figures
