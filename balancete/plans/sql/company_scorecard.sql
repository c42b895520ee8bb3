SELECT id_empresa, nome_empresa, ticker, segmento, data_fim,
       receita_liquida, ebitda, margem_ebit, margem_liquida, roic, roe, roa, divida_liquida_ebitda
FROM empresa
LEFT JOIN company_segments USING (id_empresa)
LEFT JOIN (
    SELECT * FROM ttm_indicators WHERE receita_liquida > 0 AND ativo_total > 0
    QUALIFY data_fim = max(data_fim) OVER (PARTITION BY id_empresa)
) USING (id_empresa)
