SELECT t.id_empresa, t.data_fim, t.metric, ttm, if(count(q.valor) = 4, sum(q.valor), NULL) AS four_quarters,
       CASE WHEN abs(ttm - four_quarters) <= 0.5 THEN 'agree'
            WHEN abs(ttm - four_quarters) > 0.5 THEN 'differ'
            WHEN ttm IS NOT NULL THEN 'ttm_only'
            WHEN four_quarters IS NOT NULL THEN 'quarters_only'
            ELSE 'neither' END AS verdict
FROM ttm_flows t
LEFT JOIN discrete_quarters q ON q.id_empresa = t.id_empresa AND q.metric = t.metric
    AND date_diff('month', q.quarter_end, t.data_fim) BETWEEN 0 AND 9
WHERE t.data_fim + 1 = date_trunc('quarter', t.data_fim + 1)
GROUP BY t.id_empresa, t.data_fim, t.metric, ttm
