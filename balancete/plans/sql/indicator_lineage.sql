-- Each term lists the periods that may serve it, best first. Those of B start where the period of A does.
SELECT w.id_empresa, t AS data_fim, w.metric, term, id_dado, descricao, source_start, source_end, valor,
       list_position(periods, [source_start, source_end]) > 1 AS fallback
FROM (
    SELECT d.id_empresa, t, d.metric, term,
           CASE term
               WHEN 'A' THEN years
               WHEN 'B' THEN if(a.id_dado IS NULL, [], [[a.source_start, year_ago], [a.source_start, t]])
               WHEN 'C' THEN [[make_date(y, 1, 1), t], [make_date(if(month(t) > 4, y, y - 1), 4, 1), t]]
               ELSE [[a.source_start, t]]
           END AS periods
    FROM (
        SELECT id_empresa, data_fim AS t, year(t) AS y, (t - INTERVAL 1 YEAR)::DATE AS year_ago, metric,
               [[make_date(y - 1, 1, 1), make_date(y - 1, 12, 31)],
                [make_date(y - 1, 4, 1), make_date(y, 3, 31)]] AS years,
               unnest(if(kind = 'flow', ['A', 'B', 'C'], ['balance'])) AS term
        FROM ttm_metrics JOIN standard_registry ON true
    ) d
    LEFT JOIN series_lines a ON a.id_empresa = d.id_empresa AND a.metric = d.metric
        AND if(term = 'balance', a.source_end = t, list_contains(years, [a.source_start, a.source_end]))
    QUALIFY row_number() OVER (PARTITION BY d.id_empresa, t, d.metric, term ORDER BY a.source_start) = 1
) w
LEFT JOIN series_lines l ON l.id_empresa = w.id_empresa AND l.metric = w.metric
    AND list_contains(periods, [source_start, source_end])
QUALIFY row_number() OVER (PARTITION BY w.id_empresa, t, w.metric, term ORDER BY fallback) = 1
