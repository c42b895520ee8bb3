-- with stored_facts = first_and_latest_facts
SELECT a.id_empresa.company AS id_empresa, a.data_fim,
       a.receita_liquida AS receita_liquida_first, b.receita_liquida AS receita_liquida_latest,
       a.lucro_liquido AS lucro_liquido_first, b.lucro_liquido AS lucro_liquido_latest,
       a.roe AS roe_first, b.roe AS roe_latest
FROM ttm_indicators a JOIN ttm_indicators b ON a.id_empresa.company = b.id_empresa.company AND a.data_fim = b.data_fim
WHERE a.id_empresa.version = 'first' AND b.id_empresa.version = 'latest'
    AND (a.receita_liquida <> b.receita_liquida OR a.lucro_liquido <> b.lucro_liquido OR a.roe IS DISTINCT FROM b.roe)
