-- The stored facts as step 0, and what each of the three loads brings.
SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor, step
FROM (
    SELECT *, 0 AS step FROM stored_facts
    UNION ALL BY NAME SELECT *, 1 AS step FROM restatements_by_arrival
    UNION ALL BY NAME SELECT *, 2 AS step FROM stream_payload_ingest
    UNION ALL BY NAME SELECT *, 3 AS step FROM incoming_facts
)
