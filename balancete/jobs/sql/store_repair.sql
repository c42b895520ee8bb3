SELECT id_dado,
       CASE WHEN merged_id IS NULL THEN 'no_report'
            WHEN descricao IS NULL THEN 'no_label'
            WHEN id_dado <> first_value(id_dado) OVER rivals THEN 'superseded'
            WHEN l.id_relatorio <> merged_id THEN 'moved'
            ELSE 'kept' END AS outcome,
       if(outcome LIKE 'no%', NULL, first_value(id_dado) OVER rivals) AS surviving_id,
       if(outcome LIKE 'no%', NULL, merged_id) AS id_relatorio,
       if(outcome LIKE 'no%', NULL, merged_start) AS data_inicio,
       if(outcome LIKE 'no%', NULL, first_value(if(isfinite(l.valor), l.valor, NULL)) OVER rivals) AS valor
FROM dados_relatorio l
LEFT JOIN (
    SELECT id_relatorio, data_inicio AS old_start,
           if(tipo_relatorio IN ('Balanço Patrimonial Ativo', 'Balanço Patrimonial Passivo'), NULL, data_inicio)
               AS merged_start,
           min(id_relatorio) OVER (PARTITION BY id_empresa, tipo_relatorio, merged_start, data_fim) AS merged_id
    FROM relatorio
    WHERE id_empresa IS NOT NULL AND tipo_relatorio IS NOT NULL
) r ON r.id_relatorio = l.id_relatorio
WINDOW rivals AS (PARTITION BY merged_id, descricao ORDER BY old_start NULLS FIRST, id_dado)
