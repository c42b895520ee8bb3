SELECT id_empresa, data_inicio, data_fim,
       max(valor) FILTER (tipo_relatorio = 'Balanço Patrimonial Ativo' AND descricao = 'Ativo Total') AS assets,
       max(valor) FILTER (tipo_relatorio = 'Balanço Patrimonial Passivo' AND descricao = 'Passivo Total') AS claims,
       assets - claims AS difference,
       CASE WHEN abs(difference) <= 1 THEN 'balanced' WHEN abs(difference) > 1 THEN 'unbalanced' ELSE 'incomplete' END
           AS verdict
FROM stored_facts
WHERE tipo_relatorio IN (SELECT title FROM six_statements WHERE is_balance)
GROUP BY id_empresa, data_inicio, data_fim
