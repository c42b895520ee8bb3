SELECT * REPLACE (data_inicio::VARCHAR AS data_inicio, data_fim::VARCHAR AS data_fim)
FROM (
    PIVOT (SELECT * FROM period_indicators_strict)
    ON indicator IN (
        'roic', 'roe', 'roa', 'divida_liquida_sobre_ebitda', 'margem_liquida', 'margem_ebit', 'capital_investido',
        'patrimonio_liquido', 'divida_bruta', 'divida_total_liquida', 'ebit', 'ebitda'
    )
    USING max(valor) GROUP BY id_empresa, data_inicio, data_fim
) SEMI JOIN (SELECT * FROM period_inputs WHERE COLUMNS(*) IS NOT NULL) USING (id_empresa, data_inicio, data_fim)
ORDER BY data_inicio DESC, data_fim DESC, id_empresa
