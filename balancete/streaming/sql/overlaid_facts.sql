-- The stored facts of the companies that have filed, overlaid with the newest filed values.
SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor
FROM (SELECT * FROM restatements_by_filing UNION ALL BY NAME SELECT * FROM stored_facts)
WHERE id_empresa IN (SELECT id_empresa FROM filed_facts)
QUALIFY row_number() OVER (
    PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao ORDER BY filing_date IS NULL
) = 1
