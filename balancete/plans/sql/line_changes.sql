SELECT f.id_empresa, f.tipo_relatorio, f.data_inicio, f.data_fim, f.descricao, f.valor, p.valor AS prior_valor,
       f.valor - p.valor AS abs_change, abs_change / nullif(abs(p.valor), 0) AS rel_change
FROM stored_facts f
LEFT JOIN stored_facts p ON p.id_empresa = f.id_empresa AND p.tipo_relatorio = f.tipo_relatorio
    AND p.descricao = f.descricao AND p.data_fim = (f.data_fim - INTERVAL 1 YEAR)::DATE
    AND p.data_inicio IS NOT DISTINCT FROM (f.data_inicio - INTERVAL 1 YEAR)::DATE
