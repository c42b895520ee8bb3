-- with stored_facts = facts_known_at_year_ends
SELECT i.id_empresa.known_on AS known_on, i.id_empresa.company AS id_empresa, data_fim,
       receita_liquida, ebitda, roic, roe, divida_liquida_ebitda
FROM ttm_indicators i
QUALIFY data_fim = max(data_fim) OVER (PARTITION BY i.id_empresa)
