WITH reports AS (
    SELECT *, min(id_relatorio) OVER (PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim) AS lowest
    FROM relatorio
), lines AS (
    SELECT *, min(id_dado) OVER (PARTITION BY id_relatorio, descricao) AS lowest FROM dados_relatorio
)
SELECT 'report_no_company' AS problem, id_relatorio AS row_id, NULL::BIGINT AS first_id
FROM reports ANTI JOIN empresa USING (id_empresa)
UNION ALL SELECT 'report_no_title', id_relatorio, NULL FROM reports WHERE tipo_relatorio IS NULL
UNION ALL SELECT 'report_no_lines', id_relatorio, NULL FROM reports ANTI JOIN lines USING (id_relatorio)
UNION ALL SELECT 'report_repeated', id_relatorio, lowest FROM reports WHERE lowest < id_relatorio
UNION ALL SELECT 'line_no_report', id_dado, NULL FROM lines ANTI JOIN reports USING (id_relatorio)
UNION ALL SELECT 'line_no_label', id_dado, NULL FROM lines WHERE descricao IS NULL
UNION ALL SELECT 'line_no_value', id_dado, NULL FROM lines WHERE valor IS NULL OR NOT isfinite(valor)
UNION ALL SELECT 'line_repeated', id_dado, lowest FROM lines
WHERE lowest < id_dado AND id_relatorio IS NOT NULL AND descricao IS NOT NULL
