-- The balances as usual, and flows from last fiscal year (a), its part up to the same date (b) and this one so far (c).
SELECT id_empresa, data_fim, metric, valor FROM reporting_date_values WHERE kind = 'stock'
UNION ALL
SELECT y.id_empresa, y.data_fim, c.metric,
       if(y.data_fim = (s + INTERVAL 1 YEAR)::DATE - 1, c.valor, a.valor - b.valor + c.valor)
FROM (SELECT *, fiscal_year_start AS s FROM fiscal_year_starts) y
JOIN metric_series c ON c.id_empresa = y.id_empresa AND c.data_inicio = s AND c.data_fim = y.data_fim
LEFT JOIN metric_series a ON a.id_empresa = y.id_empresa AND a.metric = c.metric
    AND a.data_inicio = (s - INTERVAL 1 YEAR)::DATE AND a.data_fim = s - 1
LEFT JOIN metric_series b ON b.id_empresa = y.id_empresa AND b.metric = c.metric
    AND b.data_inicio = (s - INTERVAL 1 YEAR)::DATE AND b.data_fim = (y.data_fim - INTERVAL 1 YEAR)::DATE
