WITH per_filing AS (
    SELECT *, (id_empresa, tipo_relatorio, data_inicio, data_fim, descricao) AS fact FROM filed_values
    QUALIFY row_number() OVER (PARTITION BY fact, filing_date ORDER BY batch_id DESC, fact_id DESC) = 1
), run_starts AS (
    SELECT * FROM per_filing
    WINDOW filings AS (PARTITION BY fact ORDER BY filing_date)
    QUALIFY row_number() OVER filings = 1 OR valor IS DISTINCT FROM lag(valor) OVER filings
)
SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, (row_number() OVER runs)::INT AS version_no, valor,
       filing_date AS valid_from, lead(filing_date) OVER runs AS valid_to
FROM run_starts
WINDOW runs AS (PARTITION BY fact ORDER BY filing_date)
