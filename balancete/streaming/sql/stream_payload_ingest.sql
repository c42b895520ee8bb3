SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor, payload_id
FROM payload_facts
QUALIFY row_number() OVER (
    PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao ORDER BY received_at DESC, payload_id DESC
) = 1
