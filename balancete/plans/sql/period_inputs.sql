PIVOT (SELECT * FROM balance_alignment JOIN standard_registry USING (tipo_relatorio) WHERE descricao = labels[1])
ON metric IN (
    'receita_liquida', 'ebit', 'resultado_liquido', 'participacao_nao_controladora', 'lucro_liquido', 'deprec',
    'ativo_total', 'passivo_circulante', 'total_emprestimos_e_financiamentos', 'caixa_e_equivalentes',
    'aplicacoes_financeiras', 'patrimonio_liquido', 'participacao_nao_controladora_acionistas',
    'total_emprestimos_e_financiamentos_lp'
)
USING max(valor) GROUP BY id_empresa, data_inicio, data_fim
