-- The reports after registration, without the ids that new ones are given.
SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, min(id_relatorio) AS stored_id,
       if(stored_id IS NULL, min(landed_at), arg_min_null(r.ultima_atualizacao, id_relatorio)) AS ultima_atualizacao,
       stored_id IS NULL AS inserted
FROM (SELECT * FROM relatorio UNION ALL BY NAME SELECT * FROM filed_facts) r
GROUP BY id_empresa, tipo_relatorio, data_inicio, data_fim
