-- The 14 standard metrics with their labels by priority.
SELECT * FROM (VALUES
    ('receita_liquida', 'flow', 'Demonstração do Resultado', ['Receita de Venda de Bens e/ou Serviços']),
    ('ebit', 'flow', 'Demonstração do Resultado', ['Resultado Antes do Resultado Financeiro e dos Tributos']),
    ('resultado_liquido', 'flow', 'Demonstração do Resultado', ['Resultado Líquido das Operações Continuadas']),
    ('participacao_nao_controladora', 'flow', 'Demonstração do Resultado', ['Atribuído a Sócios Não Controladores']),
    ('lucro_liquido', 'flow', 'Demonstração do Resultado', ['Atribuído a Sócios da Empresa Controladora']),
    ('deprec', 'flow', 'Demonstração do Fluxo de Caixa',
        ['Depreciação, Amortização e Exaustão', 'Depreciação e amortização', 'Depreciação, depleção e amortização']),
    ('ativo_total', 'stock', 'Balanço Patrimonial Ativo', ['Ativo Total']),
    ('caixa_e_equivalentes', 'stock', 'Balanço Patrimonial Ativo', ['Caixa e Equivalentes de Caixa']),
    ('aplicacoes_financeiras', 'stock', 'Balanço Patrimonial Ativo',
        ['Aplicações Financeiras1', 'Aplicações Financeiras']),
    ('passivo_circulante', 'stock', 'Balanço Patrimonial Passivo', ['Passivo Circulante']),
    ('total_emprestimos_e_financiamentos', 'stock', 'Balanço Patrimonial Passivo', ['Empréstimos e Financiamentos']),
    ('total_emprestimos_e_financiamentos_lp', 'stock', 'Balanço Patrimonial Passivo',
        ['Empréstimos e Financiamentos3']),
    ('patrimonio_liquido', 'stock', 'Balanço Patrimonial Passivo', ['Patrimônio Líquido Consolidado']),
    ('participacao_nao_controladora_acionistas', 'stock', 'Balanço Patrimonial Passivo',
        ['Participação dos Acionistas Não Controladores'])
) AS registry(metric, kind, tipo_relatorio, labels)
