-- uses: typed_reports
SELECT
    report_id, mes_ano, categoria, qtd,
    period IS NULL AS bad_period, category IS NULL AS bad_category, quantity IS NULL AS bad_quantity
FROM typed_reports
WHERE period IS NULL OR category IS NULL OR quantity IS NULL
