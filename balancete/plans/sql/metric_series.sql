SELECT id_empresa, metric, if(kind = 'flow', f.data_inicio, NULL) AS data_inicio, data_fim, kind, priority, valor
FROM (SELECT * FROM metric_facts QUALIFY priority = min(priority) OVER (PARTITION BY id_empresa, metric)) f
WHERE metric <> 'aplicacoes_financeiras' OR f.data_inicio IS NULL
QUALIFY kind = 'flow'
    OR row_number() OVER (PARTITION BY id_empresa, metric, data_fim ORDER BY f.data_inicio NULLS FIRST) = 1
