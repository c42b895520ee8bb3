-- Per company and period, the zero-filled sums of the view's inputs, three of them also in the wrong statement.
WITH inputs AS (
    SELECT metric, tipo_relatorio, labels[1] AS descricao FROM standard_registry
    UNION ALL VALUES
        ('wrong_deprec', 'Demonstração do Resultado', 'Depreciação, Amortização e Exaustão'),
        ('wrong_liabilities', 'Balanço Patrimonial Ativo', 'Passivo Circulante'),
        ('wrong_loans', 'Balanço Patrimonial Ativo', 'Empréstimos e Financiamentos')
)
SELECT id_empresa, nome_empresa, data_inicio, data_fim,
       coalesce(COLUMNS(* EXCLUDE (id_empresa, nome_empresa, data_inicio, data_fim)), 0)
FROM (
    PIVOT (
        SELECT * FROM report_lines JOIN empresa USING (id_empresa) LEFT JOIN inputs USING (tipo_relatorio, descricao)
    )
    ON metric IN (
        'receita_liquida', 'ebit', 'resultado_liquido', 'participacao_nao_controladora', 'lucro_liquido', 'deprec',
        'ativo_total', 'passivo_circulante', 'total_emprestimos_e_financiamentos', 'caixa_e_equivalentes',
        'aplicacoes_financeiras', 'patrimonio_liquido', 'participacao_nao_controladora_acionistas',
        'total_emprestimos_e_financiamentos_lp', 'wrong_deprec', 'wrong_liabilities', 'wrong_loans'
    )
    USING sum(valor) GROUP BY id_empresa, nome_empresa, data_inicio, data_fim
)
