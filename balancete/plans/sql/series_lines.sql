-- The stored fact behind each row of the metric series.
SELECT id_empresa, metric, kind, id_dado, descricao, data_inicio AS source_start, data_fim AS source_end, valor
FROM (
    SELECT * FROM stored_facts JOIN standard_registry USING (tipo_relatorio)
    WHERE list_contains(labels, descricao)
    QUALIFY rank() OVER (PARTITION BY id_empresa, metric ORDER BY list_position(labels, descricao)) = 1
)
WHERE metric <> 'aplicacoes_financeiras' OR data_inicio IS NULL
QUALIFY kind = 'flow'
    OR row_number() OVER (PARTITION BY id_empresa, metric, data_fim ORDER BY data_inicio NULLS FIRST) = 1
