SELECT id_empresa, fiscal_year, kind, reference_date, arg_max(filing_url, pos) AS filing_url
FROM index_entries e
WHERE e.filing_url IS NOT NULL AND (kind = 'DFP' OR reference_date IS NOT NULL)
GROUP BY ALL
