WITH entries AS (
    SELECT uf AS state, true AS is_plant FROM inspected_plants
    UNION ALL
    SELECT unidade_da_federacao, false FROM fertilizer_sites WHERE status_do_registro = 'ATIVO'
)
SELECT
    upper(regexp_replace(state, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS geo,
    count(*) FILTER (is_plant) AS n_sites,
    count(*) FILTER (NOT is_plant) AS n_active_sites
FROM entries
WHERE geo <> ''
GROUP BY ALL
