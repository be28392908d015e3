-- The indicator dataset of every plant and, under a null plant_id, that of the whole country.
-- uses: clean_facts, indicator_values
WITH owned AS (
    SELECT plant_id, period, category, quantity FROM clean_facts WHERE plant_id IS NOT NULL
    UNION ALL
    SELECT NULL, period, category, quantity FROM clean_facts
),
yearly AS (
    SELECT
        plant_id, make_date(year(period), 1, 1) AS january,
        fsum(quantity) FILTER (category = 'BOVINOS') AS bovinos,
        fsum(quantity) FILTER (category = 'SUÍNOS') AS suinos,
        fsum(quantity) FILTER (category = 'AVES') AS aves
    FROM owned
    GROUP BY ALL
),
calendar AS (
    SELECT
        plant_id,
        CAST(unnest(generate_series(min(january), max(january), INTERVAL 1 MONTH)) AS DATE) AS period
    FROM yearly
    GROUP BY plant_id
),
indicators AS (
    SELECT
        ref_month,
        max(value) FILTER (indicator = 'cambio_dolar') AS cambio_dolar,
        max(value) FILTER (indicator = 'ipca') AS ipca,
        max(value) FILTER (indicator = 'preco_milho') AS preco_milho
    FROM indicator_values
    GROUP BY ref_month
),
joined AS (
    SELECT c.plant_id, period, bovinos, suinos, aves, cambio_dolar, ipca, preco_milho
    FROM calendar c
    LEFT JOIN yearly y ON c.plant_id IS NOT DISTINCT FROM y.plant_id AND year(period) = year(january)
    LEFT JOIN indicators ON ref_month = period
),
filled AS (
    SELECT
        plant_id, period,
        coalesce(
            last_value(COLUMNS(* EXCLUDE (plant_id, period)) IGNORE NULLS)
                OVER (PARTITION BY plant_id ORDER BY period),
            last_value(COLUMNS(* EXCLUDE (plant_id, period)) IGNORE NULLS)
                OVER (PARTITION BY plant_id ORDER BY period DESC)
        )
    FROM joined
)
SELECT
    *,
    lag(cambio_dolar, 1) OVER w AS cambio_dolar_lag_1m,
    lag(cambio_dolar, 2) OVER w AS cambio_dolar_lag_2m,
    lag(cambio_dolar, 3) OVER w AS cambio_dolar_lag_3m,
    lag(cambio_dolar, 6) OVER w AS cambio_dolar_lag_6m,
    lag(cambio_dolar, 12) OVER w AS cambio_dolar_lag_12m,
    lag(ipca, 1) OVER w AS ipca_lag_1m,
    lag(ipca, 2) OVER w AS ipca_lag_2m,
    lag(ipca, 3) OVER w AS ipca_lag_3m,
    lag(ipca, 6) OVER w AS ipca_lag_6m,
    lag(ipca, 12) OVER w AS ipca_lag_12m,
    lag(preco_milho, 1) OVER w AS preco_milho_lag_1m,
    lag(preco_milho, 2) OVER w AS preco_milho_lag_2m,
    lag(preco_milho, 3) OVER w AS preco_milho_lag_3m,
    lag(preco_milho, 6) OVER w AS preco_milho_lag_6m,
    lag(preco_milho, 12) OVER w AS preco_milho_lag_12m
FROM filled
WINDOW w AS (PARTITION BY plant_id ORDER BY period)
QUALIFY cambio_dolar_lag_12m + ipca_lag_12m + preco_milho_lag_12m IS NOT NULL
