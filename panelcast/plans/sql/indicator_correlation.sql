-- uses: plant_panel, indicator_values
SELECT
    geo, plant_id, category, p.indicator, lag_months, CAST(count(value) AS INT) AS n_pairs,
    CASE
        WHEN n_pairs >= 3 AND count(DISTINCT value) > 1
            AND count(DISTINCT quantity) FILTER (value IS NOT NULL) > 1
        THEN corr(quantity, value)
    END AS correlation
FROM (
    SELECT *, unnest(['cambio_dolar', 'ipca', 'preco_milho']) AS indicator
    FROM (SELECT *, unnest([0, 1, 2, 3, 6, 12]) AS lag_months FROM plant_panel)
) p
LEFT JOIN indicator_values i
    ON i.indicator = p.indicator AND ref_month = period - to_months(lag_months)
GROUP BY geo, plant_id, category, p.indicator, lag_months
