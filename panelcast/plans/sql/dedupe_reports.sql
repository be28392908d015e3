SELECT
    report_id, mes_ano, uf_procedencia, plant_id, categoria, qtd, observacao,
    min(received_at) AS first_received_at, count(*) AS n_copies
FROM slaughter_reports
GROUP BY ALL
