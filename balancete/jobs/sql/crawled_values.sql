-- The filed values of a crawl, without their generated ids.
SELECT greatest(filing.fetched_at, statement.fetched_at) AS landed_at, id_empresa, filing_date, tipo_relatorio,
       data_inicio, data_fim, conta, descricao, valor, fiscal_year, row_pos, col_pos
FROM filing_selection
JOIN statement_facts f USING (filing_url)
JOIN statement_links l ON l.filing_url = f.filing_url AND l.title = tipo_relatorio
JOIN page_landings filing ON filing.url = f.filing_url
JOIN page_landings statement ON statement.url = l.statement_url
