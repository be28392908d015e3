-- uses: current_forecasts
SELECT
    level, model_name, category, period, place AS geo, fsum(q50) AS forecast, count(*) AS n_series,
    count(DISTINCT plant_id) AS n_plants
FROM (
    SELECT *, unnest(['state', 'national']) AS level, unnest([geo, 'ALL']) AS place
    FROM current_forecasts
)
GROUP BY level, model_name, category, period, place
