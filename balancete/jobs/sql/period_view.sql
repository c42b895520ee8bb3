SELECT id_empresa, nome_empresa, data_inicio, data_fim, lucro_liquido,
       resultado_liquido / nullif(receita_liquida, 0) AS margem_liquida,
       ebit,
       ebit / nullif(receita_liquida, 0) AS margem_ebit,
       ebit + wrong_deprec AS ebitda,
       ebit + wrong_deprec / nullif(receita_liquida, 0) AS margem_ebitda,
       ativo_total, passivo_circulante, total_emprestimos_e_financiamentos,
       caixa_e_equivalentes AS caixa_e_equivalentes_de_caixa, aplicacoes_financeiras,
       ativo_total - passivo_circulante + total_emprestimos_e_financiamentos - caixa_e_equivalentes
           - aplicacoes_financeiras AS capital_investido,
       s.patrimonio_liquido AS patrimonio_liquido_consolidado,
       s.patrimonio_liquido - participacao_nao_controladora_acionistas AS patrimonio_liquido,
       total_emprestimos_e_financiamentos + total_emprestimos_e_financiamentos_lp AS divida_bruta,
       divida_bruta - caixa_e_equivalentes - aplicacoes_financeiras AS divida_liquida,
       ebit * 0.66 / nullif(
           ativo_total - wrong_liabilities + wrong_loans - caixa_e_equivalentes - aplicacoes_financeiras, 0
       ) AS roic,
       (lucro_liquido + participacao_nao_controladora)
           / nullif(s.patrimonio_liquido + participacao_nao_controladora_acionistas, 0) AS roe
FROM period_sums s
