SELECT n.id_empresa, n.tipo_relatorio, n.data_inicio, n.data_fim, n.descricao, s.valor AS old_valor, n.valor,
       if(s.id_dado IS NULL, 'inserted', 'updated') AS merge_action
FROM restatements_by_arrival n
LEFT JOIN stored_facts s ON s.id_empresa = n.id_empresa AND s.tipo_relatorio = n.tipo_relatorio
    AND s.data_inicio IS NOT DISTINCT FROM n.data_inicio AND s.data_fim = n.data_fim AND s.descricao = n.descricao
WHERE s.id_dado IS NULL OR s.valor IS DISTINCT FROM n.valor
