SELECT segmento, data_fim, (row_number() OVER (peers ORDER BY roic DESC, id_empresa))::INT AS place, id_empresa, roic,
       count(*) OVER peers AS n_peers, median(roic) OVER peers AS median_roic
FROM ttm_indicators JOIN company_segments USING (id_empresa)
WHERE segmento IS NOT NULL AND receita_liquida > 0 AND capital_investido > 0
WINDOW peers AS (PARTITION BY segmento, data_fim)
QUALIFY place <= 10
