-- uses: forecast_pairs
SELECT
    model_name, category, period, count(*) AS n_pairs,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    coalesce(100 * avg(abs(miss / nullif(actual, 0))), CAST('inf' AS DOUBLE)) AS mape
FROM forecast_pairs
GROUP BY model_name, category, period
