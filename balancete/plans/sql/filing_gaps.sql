SELECT id_empresa, tipo_relatorio, (covered + INTERVAL 3 MONTH)::DATE AS gap_start, resumed - 1 AS gap_end,
       (date_diff('month', covered, resumed) // 3 - 1)::INT AS n_quarters
FROM (
    SELECT *, lead(covered) OVER (PARTITION BY id_empresa, tipo_relatorio ORDER BY covered) AS resumed
    FROM (SELECT DISTINCT id_empresa, tipo_relatorio, date_trunc('quarter', data_fim)::DATE AS covered FROM relatorio)
)
WHERE id_empresa IS NOT NULL AND tipo_relatorio IS NOT NULL AND n_quarters > 0
