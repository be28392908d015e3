-- uses: plant_panel
WITH steps AS (
    SELECT p.geo, p.plant_id, p.category, e.quantity AS level, p.quantity - e.quantity AS change
    FROM plant_panel p
    LEFT JOIN plant_panel e
        ON p.geo = e.geo AND p.plant_id = e.plant_id AND p.category = e.category
        AND e.period = p.period - INTERVAL 1 MONTH
),
fits AS (
    SELECT
        geo, plant_id, category, CAST(count(level) AS INT) AS n_pairs,
        CASE WHEN n_pairs >= 12 AND min(level) < max(level) THEN regr_slope(change, level) END
            AS coefficient,
        regr_sxx(change, level) AS sxx,
        regr_syy(change, level) - coefficient * regr_sxy(change, level) AS rss,
        sum(change * change) AS squares
    FROM steps
    GROUP BY geo, plant_id, category
)
SELECT
    geo, plant_id, category, n_pairs, coefficient,
    CASE WHEN rss > 1e-12 * squares THEN coefficient / sqrt(rss / (n_pairs - 2) / sxx) END
        AS statistic
FROM fits
