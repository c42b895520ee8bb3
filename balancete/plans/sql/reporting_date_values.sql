-- Every metric at every reporting date: trailing for a flow, the balance of exactly that day for a stock.
SELECT id_empresa, data_fim, metric, 'flow' AS kind, ttm AS valor FROM ttm_flows
UNION ALL
SELECT d.id_empresa, d.data_fim, r.metric, r.kind, v.valor
FROM (SELECT DISTINCT id_empresa, data_fim FROM metric_series WHERE metric = 'receita_liquida') d
JOIN standard_registry r ON r.kind = 'stock'
LEFT JOIN metric_series v ON v.id_empresa = d.id_empresa AND v.data_fim = d.data_fim AND v.metric = r.metric
