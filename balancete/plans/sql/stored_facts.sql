SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, if(isfinite(valor), valor, NULL) AS valor, id_dado
FROM dados_relatorio JOIN relatorio USING (id_relatorio)
WHERE id_empresa IS NOT NULL AND tipo_relatorio IS NOT NULL AND descricao IS NOT NULL
QUALIFY id_dado = min(id_dado) OVER (PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao)
