-- Last full year (a) less its part up to the same date (b) plus this year to date (c), each with one fallback.
SELECT s.id_empresa, s.t AS data_fim, s.metric,
       if(a1.metric IS NULL, a2.valor, a1.valor) - if(b1.metric IS NULL, b2.valor, b1.valor)
           + if(c1.metric IS NULL, c2.valor, c1.valor) AS ttm
FROM (
    SELECT DISTINCT id_empresa, data_fim AS t, year(data_fim) AS y, r.metric
    FROM metric_series v JOIN standard_registry r ON r.kind = 'flow'
    WHERE v.metric = 'receita_liquida'
) s
LEFT JOIN metric_series a1 ON a1.id_empresa = s.id_empresa AND a1.metric = s.metric
    AND a1.data_inicio = make_date(y - 1, 1, 1) AND a1.data_fim = make_date(y - 1, 12, 31)
LEFT JOIN metric_series a2 ON a2.id_empresa = s.id_empresa AND a2.metric = s.metric
    AND a2.data_inicio = make_date(y - 1, 4, 1) AND a2.data_fim = make_date(y, 3, 31)
LEFT JOIN metric_series b1 ON b1.id_empresa = s.id_empresa AND b1.metric = s.metric
    AND b1.data_inicio = coalesce(a1.data_inicio, a2.data_inicio) AND b1.data_fim = (t - INTERVAL 1 YEAR)::DATE
LEFT JOIN metric_series b2 ON b2.id_empresa = s.id_empresa AND b2.metric = s.metric
    AND b2.data_inicio = coalesce(a1.data_inicio, a2.data_inicio) AND b2.data_fim = t
LEFT JOIN metric_series c1 ON c1.id_empresa = s.id_empresa AND c1.metric = s.metric
    AND c1.data_inicio = make_date(y, 1, 1) AND c1.data_fim = t
LEFT JOIN metric_series c2 ON c2.id_empresa = s.id_empresa AND c2.metric = s.metric
    AND c2.data_inicio = make_date(if(month(t) > 4, y, y - 1), 4, 1) AND c2.data_fim = t
