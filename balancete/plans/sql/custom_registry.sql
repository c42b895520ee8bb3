-- The standard metrics and the newest definition of each custom one, which replaces a standard one of its name.
SELECT * FROM standard_registry WHERE metric NOT IN (SELECT nome_metrica FROM custom_metrics)
UNION ALL
SELECT nome_metrica, if(ajustada, 'stock', 'flow'), tipo_relatorio, descricoes
FROM custom_metrics
QUALIFY definition_id = max(definition_id) OVER (PARTITION BY nome_metrica)
