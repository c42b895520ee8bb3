SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao,
       arg_min(valor, (filing_date, batch_id, fact_id)) AS first_valor,
       arg_max(valor, (filing_date, batch_id, fact_id)) AS latest_valor,
       min(filing_date) AS first_filing_date, max(filing_date) AS latest_filing_date
FROM filed_facts WHERE isfinite(valor)
GROUP BY ALL HAVING 100 * abs(latest_valor - first_valor) > abs(first_valor)
