SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor, filing_date, batch_id,
       count(*) OVER fact AS n_versions
FROM filed_values
WINDOW fact AS (PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao)
QUALIFY row_number() OVER (fact ORDER BY batch_id DESC, filing_date DESC, fact_id DESC) = 1
