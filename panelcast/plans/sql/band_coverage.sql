-- uses: forecast_pairs
SELECT
    model_name, geo, category, count(*) AS n_pairs,
    count(*) FILTER (actual BETWEEN q05 AND q95) / count(*) AS coverage,
    count(*) FILTER (q05 > q50 OR q50 > q95) AS n_crossed,
    avg(q95 - q05) AS mean_width,
    avg(greatest(0.05 * (actual - q05), -0.95 * (actual - q05))) AS pinball_05,
    avg(abs(miss)) / 2 AS pinball_50,
    avg(greatest(0.95 * (actual - q95), -0.05 * (actual - q95))) AS pinball_95
FROM forecast_pairs
WHERE q05 IS NOT NULL AND q95 IS NOT NULL
GROUP BY model_name, geo, category
