WITH wide AS (
    SELECT 'ttm' AS origin, make_date(year(data_fim), 1, 1) AS data_inicio, * FROM ttm_indicators
    UNION ALL BY NAME SELECT 'view' AS origin, * FROM period_view
    UNION ALL BY NAME SELECT 'corrected' AS origin, * FROM period_view_corrected
), tall AS (
    SELECT origin, id_empresa, data_inicio, data_fim, indicator, valor
    FROM wide UNPIVOT INCLUDE NULLS (
        valor FOR indicator IN (roic, roe, margem_ebit, margem_liquida, ebitda, capital_investido)
    )
)
SELECT id_empresa, data_fim, indicator,
       t.valor AS ttm_value, s.valor AS strict_value, v.valor AS view_value, c.valor AS corrected_value,
       list_count([t.valor, s.valor, v.valor, c.valor])::INT AS n_values,
       coalesce(greatest(t.valor, s.valor, v.valor, c.valor) - least(t.valor, s.valor, v.valor, c.valor) > 1e-4, false)
           AS disagree
FROM (SELECT * FROM tall WHERE origin = 'ttm' AND month(data_fim) = 12 AND day(data_fim) = 31) t
LEFT JOIN period_indicators_strict s USING (id_empresa, data_inicio, data_fim, indicator)
LEFT JOIN (SELECT * FROM tall WHERE origin = 'view') v USING (id_empresa, data_inicio, data_fim, indicator)
LEFT JOIN (SELECT * FROM tall WHERE origin = 'corrected') c USING (id_empresa, data_inicio, data_fim, indicator)
