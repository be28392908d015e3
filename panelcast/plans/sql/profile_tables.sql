WITH cells AS (
    SELECT 'slaughter_reports' AS table_name, unnest([
        ('report_id', 1, 'integer', report_id IS NOT NULL),
        ('mes_ano', 2, 'text', mes_ano IS NOT NULL),
        ('uf_procedencia', 3, 'text', uf_procedencia IS NOT NULL),
        ('plant_id', 4, 'integer', plant_id IS NOT NULL),
        ('categoria', 5, 'text', categoria IS NOT NULL),
        ('qtd', 6, 'text', qtd IS NOT NULL),
        ('observacao', 7, 'text', observacao IS NOT NULL),
        ('received_at', 8, 'timestamp', received_at IS NOT NULL)
    ]) AS cell
    FROM slaughter_reports
    UNION ALL
    SELECT 'inspected_plants', unnest([
        ('plant_id', 1, 'integer', plant_id IS NOT NULL),
        ('uf', 2, 'text', uf IS NOT NULL),
        ('razao_social', 3, 'text', razao_social IS NOT NULL),
        ('classe', 4, 'text', classe IS NOT NULL)
    ])
    FROM inspected_plants
    UNION ALL
    SELECT 'fertilizer_sites', unnest([
        ('site_id', 1, 'integer', site_id IS NOT NULL),
        ('unidade_da_federacao', 2, 'text', unidade_da_federacao IS NOT NULL),
        ('status_do_registro', 3, 'text', status_do_registro IS NOT NULL),
        ('razao_social', 4, 'text', razao_social IS NOT NULL),
        ('atividade', 5, 'text', atividade IS NOT NULL)
    ])
    FROM fertilizer_sites
)
SELECT
    table_name, cell[1] AS column_name, cell[2] AS position, cell[3] AS data_type,
    count(*) AS n_rows, count(*) FILTER (cell[4]) AS n_filled
FROM cells
GROUP BY ALL
