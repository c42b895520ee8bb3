SELECT id_empresa, data_fim, round_even(COLUMNS(* EXCLUDE (id_empresa, data_fim)) * 10000, 0) / 10000 + 0
FROM (
    SELECT * REPLACE (patrimonio_liquido - participacao_nao_controladora_acionistas AS patrimonio_liquido),
           ativo_total - passivo_circulante + total_emprestimos_e_financiamentos - caixa_e_equivalentes
               - aplicacoes_financeiras AS capital_investido,
           ebit + deprec AS ebitda,
           total_emprestimos_e_financiamentos + total_emprestimos_e_financiamentos_lp AS divida_bruta,
           ebit * 0.66 / nullif(capital_investido, 0) AS roic,
           (lucro_liquido + participacao_nao_controladora) / nullif(m.patrimonio_liquido, 0) AS roe,
           (lucro_liquido + participacao_nao_controladora) / nullif(ativo_total, 0) AS roa,
           divida_bruta - caixa_e_equivalentes - aplicacoes_financeiras AS divida_liquida,
           ebit / nullif(receita_liquida, 0) AS margem_ebit,
           (lucro_liquido + participacao_nao_controladora) / nullif(receita_liquida, 0) AS margem_liquida,
           divida_liquida / nullif(ebitda, 0) AS divida_liquida_ebitda
    FROM zero_filled_metrics m
)
ORDER BY id_empresa, data_fim
