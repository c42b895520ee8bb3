SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor, filing_date, batch_id,
       valor IS DISTINCT FROM first_value(valor) OVER (fact ORDER BY batch_id DESC, filing_date DESC, fact_id DESC)
           AS differs_by_arrival
FROM filed_values
WINDOW fact AS (PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao)
QUALIFY row_number() OVER (fact ORDER BY filing_date DESC, batch_id DESC, fact_id DESC) = 1
