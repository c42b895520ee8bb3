SELECT id_empresa, fiscal_year, if(kind = 'DFP', balance_date, reference_date) AS filing_date, kind, filing_url
FROM filing_discovery
SEMI JOIN statement_links USING (filing_url)
LEFT JOIN (
    SELECT filing_url, arg_min(data_fim, col_pos) AS balance_date FROM statement_facts
    WHERE tipo_relatorio = 'Balanço Patrimonial Ativo' GROUP BY filing_url
) USING (filing_url)
WHERE filing_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_empresa, fiscal_year, filing_date ORDER BY kind) = 1
