SELECT
    report_id, mes_ano, uf_procedencia, plant_id, categoria, qtd, received_at,
    count(DISTINCT received_at) OVER (PARTITION BY report_id) AS n_versions
FROM slaughter_reports
QUALIFY row_number() OVER (
    PARTITION BY report_id
    ORDER BY received_at DESC, mes_ano DESC NULLS LAST, uf_procedencia DESC NULLS LAST,
        plant_id DESC NULLS LAST, categoria DESC NULLS LAST, qtd DESC NULLS LAST
) = 1
