SELECT m.id_empresa, m.data_fim,
       (m.receita_liquida - b.receita_liquida) / nullif(abs(b.receita_liquida), 0) AS revenue_growth,
       (m.ebit - b.ebit) / nullif(abs(b.ebit), 0) AS ebit_growth,
       (m.lucro_liquido - b.lucro_liquido) / nullif(abs(b.lucro_liquido), 0) AS profit_growth,
       if(m.receita_liquida > 0 AND o.receita_liquida > 0, cbrt(m.receita_liquida / o.receita_liquida) - 1, NULL)
           AS revenue_cagr_3y
FROM ttm_metrics m
LEFT JOIN ttm_metrics b ON b.id_empresa = m.id_empresa AND b.data_fim = (m.data_fim - INTERVAL 1 YEAR)::DATE
LEFT JOIN ttm_metrics o ON o.id_empresa = m.id_empresa AND o.data_fim = (m.data_fim - INTERVAL 3 YEAR)::DATE
