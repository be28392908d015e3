-- uses: clean_facts
SELECT
    request_id, period, concat_ws('_', uf, r.plant_id, especie) AS series_key,
    fsum(quantity) AS quantity
FROM forecast_requests r
JOIN clean_facts f ON geo = uf AND category = especie
WHERE r.plant_id IS NULL OR r.plant_id = f.plant_id
GROUP BY ALL
