SELECT id_empresa, data_fim, profit / receita_liquida AS net_margin, receita_liquida / ativo_total AS asset_turnover,
       ativo_total / patrimonio_liquido AS leverage, profit / patrimonio_liquido AS roe
FROM (SELECT *, lucro_liquido + coalesce(participacao_nao_controladora, 0) AS profit FROM ttm_metrics)
WHERE profit IS NOT NULL AND receita_liquida > 0 AND ativo_total > 0 AND patrimonio_liquido > 0
