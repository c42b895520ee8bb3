SELECT id_empresa, tipo_relatorio, descricao, filing_date, conta,
       lag(filing_date) OVER filings AS previous_filing_date, lag(conta) OVER filings AS previous_conta
FROM (
    SELECT id_empresa, tipo_relatorio, descricao, filing_date, arg_max(conta, (batch_id, fact_id)) AS conta
    FROM filed_facts WHERE conta IS NOT NULL AND data_fim = filing_date GROUP BY ALL
)
WINDOW filings AS (PARTITION BY id_empresa, tipo_relatorio, descricao ORDER BY filing_date)
QUALIFY conta <> previous_conta
