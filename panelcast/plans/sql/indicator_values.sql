-- Every finite indicator value, one per row.
SELECT *
FROM (
    SELECT 'cambio_dolar' AS indicator, ref_month, cambio_dolar AS value FROM economic_indicators
    UNION ALL
    SELECT 'ipca', ref_month, ipca FROM economic_indicators
    UNION ALL
    SELECT 'preco_milho', ref_month, preco_milho FROM commodity_prices
)
WHERE isfinite(value)
