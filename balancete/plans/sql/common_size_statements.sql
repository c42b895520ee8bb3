SELECT f.id_empresa, f.tipo_relatorio, f.data_inicio, f.data_fim, f.descricao, f.valor, b.valor AS base_valor,
       f.valor / nullif(b.valor, 0) AS fraction
FROM stored_facts f
JOIN (VALUES
    ('Balanço Patrimonial Ativo', 'Balanço Patrimonial Ativo', 'Ativo Total'),
    ('Balanço Patrimonial Passivo', 'Balanço Patrimonial Ativo', 'Ativo Total'),
    ('Demonstração do Resultado', 'Demonstração do Resultado', 'Receita de Venda de Bens e/ou Serviços')
) AS bases(title, base_title, base_label) ON title = f.tipo_relatorio
LEFT JOIN stored_facts b ON b.id_empresa = f.id_empresa AND b.data_inicio IS NOT DISTINCT FROM f.data_inicio
    AND b.data_fim = f.data_fim AND b.tipo_relatorio = base_title AND b.descricao = base_label
