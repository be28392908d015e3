-- uses: plant_panel
SELECT
    p.geo, p.plant_id, p.category, CAST(lag_months AS INT) AS lag_months,
    CAST(count(e.quantity) AS INT) AS n_pairs,
    CASE
        WHEN n_pairs >= 3 AND count(DISTINCT e.quantity) > 1
            AND count(DISTINCT p.quantity) FILTER (e.quantity IS NOT NULL) > 1
        THEN corr(p.quantity, e.quantity)
    END AS correlation
FROM (SELECT *, unnest(range(1, 13)) AS lag_months FROM plant_panel) p
LEFT JOIN plant_panel e
    ON p.geo = e.geo AND p.plant_id = e.plant_id AND p.category = e.category
    AND e.period = p.period - to_months(lag_months)
GROUP BY p.geo, p.plant_id, p.category, p.lag_months
