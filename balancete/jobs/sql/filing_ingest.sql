SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor,
       CASE WHEN NOT incoming THEN 'kept' WHEN count(*) OVER fact = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM (SELECT *, true AS incoming FROM incoming_facts UNION ALL BY NAME SELECT *, false AS incoming FROM stored_facts)
WINDOW fact AS (PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao)
QUALIFY row_number() OVER (fact ORDER BY incoming DESC) = 1
