SELECT id_empresa, data_inicio, data_fim, indicator, numerator / nullif(denominator, 0) AS valor
FROM (
    SELECT *,
           ativo_total - passivo_circulante + total_emprestimos_e_financiamentos - caixa_e_equivalentes
               - aplicacoes_financeiras AS capital,
           total_emprestimos_e_financiamentos + total_emprestimos_e_financiamentos_lp AS debt,
           debt - caixa_e_equivalentes - aplicacoes_financeiras AS net_debt,
           patrimonio_liquido - participacao_nao_controladora_acionistas AS equity,
           lucro_liquido + participacao_nao_controladora AS profit
    FROM period_inputs
), LATERAL (VALUES
    ('lucro_liquido', lucro_liquido, 1),
    ('ebit', ebit, 1),
    ('margem_liquida', resultado_liquido, receita_liquida),
    ('margem_ebit', ebit, receita_liquida),
    ('capital_investido', capital, 1),
    ('patrimonio_liquido', equity, 1),
    ('divida_bruta', debt, 1),
    ('divida_total_liquida', net_debt, 1),
    ('roic', ebit * 0.66, capital),
    ('roe', profit, equity + participacao_nao_controladora_acionistas),
    ('roa', profit, ativo_total),
    ('ebitda', ebit + deprec, 1),
    ('divida_liquida_sobre_ebitda', net_debt, ebit + deprec)
) AS formulas(indicator, numerator, denominator)
WHERE numerator IS NOT NULL AND denominator IS NOT NULL
