-- Each company once per year end, under a compound id, with the facts that had landed by then.
SELECT {'company': f.id_empresa, 'known_on': known_on} AS id_empresa, tipo_relatorio, data_inicio, data_fim, descricao,
       valor
FROM filed_values f
JOIN (SELECT DISTINCT make_date(year(landed_at), 12, 31) AS known_on FROM filed_facts) ON landed_at::DATE <= known_on
QUALIFY row_number() OVER (
    PARTITION BY known_on, f.id_empresa, tipo_relatorio, data_inicio, data_fim, descricao
    ORDER BY filing_date DESC, batch_id DESC, fact_id DESC
) = 1
