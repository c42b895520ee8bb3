SELECT data_fim, coverage, if(coverage = 'segment', s.segmento, NULL) AS segmento, count(*) AS n_companies,
       sum(i.receita_liquida) AS receita_liquida, sum(i.ebitda) AS ebitda, sum(i.divida_liquida) AS divida_liquida,
       sum(ebit) / sum(i.receita_liquida) AS margem_ebit,
       sum(ebit) * 0.66 / nullif(sum(capital_investido), 0) AS roic,
       sum(i.divida_liquida) / nullif(sum(i.ebitda), 0) AS divida_liquida_ebitda
FROM ttm_indicators i LEFT JOIN company_segments s USING (id_empresa),
     (VALUES ('segment'), ('market')) AS levels(coverage)
WHERE i.receita_liquida > 0 AND ativo_total > 0
GROUP BY 1, 2, 3
