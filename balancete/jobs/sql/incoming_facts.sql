-- One value per fact key from the selected filings.
SELECT id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor
FROM filing_selection JOIN statement_facts USING (filing_url)
QUALIFY row_number() OVER (
    PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao
    ORDER BY fiscal_year DESC, filing_date DESC, col_pos DESC, row_pos DESC
) = 1
