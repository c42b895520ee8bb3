SELECT id_empresa, metric, chosen_priority, coalesce(filed, 0) AS dates_filed, coalesce(kept, 0) AS dates_kept,
       dates_filed - dates_kept AS dates_lost
FROM (SELECT DISTINCT id_empresa FROM stored_facts)
JOIN standard_registry ON true
LEFT JOIN (
    SELECT id_empresa, metric, min(priority) AS chosen_priority, count(DISTINCT data_fim) AS filed
    FROM metric_facts GROUP BY ALL
) USING (id_empresa, metric)
LEFT JOIN (
    SELECT id_empresa, metric, count(DISTINCT data_fim) AS kept FROM metric_series GROUP BY ALL
) USING (id_empresa, metric)
