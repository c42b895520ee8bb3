SELECT id_empresa, metric, list_position(labels, descricao) AS priority, data_inicio, data_fim, kind, valor
FROM stored_facts JOIN standard_registry USING (tipo_relatorio)
WHERE list_contains(labels, descricao)
