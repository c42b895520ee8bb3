WITH entries AS (
    SELECT * FROM index_entries
    QUALIFY bool_and(filing_url IS NOT NULL AND (kind = 'DFP' OR reference_date IS NOT NULL))
        OVER (PARTITION BY id_empresa, fiscal_year, kind ORDER BY pos)
), filings AS (
    SELECT id_empresa, fiscal_year, coalesce(reference_date, make_date(fiscal_year, 12, 31)) AS filing_date,
           arg_max(filing_url, pos) AS filing_url
    FROM entries WHERE reference_date IS DISTINCT FROM make_date(fiscal_year, 12, 31) GROUP BY ALL
), relabelled AS (
    SELECT * REPLACE (
        if(is_balance, make_date(year(data_fim), 1, 1), data_inicio) AS data_inicio,
        if(is_balance AND year(data_fim) <> fiscal_year, make_date(year(data_fim), 12, 31), data_fim) AS data_fim
    )
    FROM (SELECT DISTINCT issuer, id_empresa, fiscal_year FROM issuer_resolution)
    JOIN filings USING (id_empresa, fiscal_year)
    JOIN statement_facts USING (filing_url)
    JOIN six_statements ON title = tipo_relatorio
)
SELECT issuer, tipo_relatorio, data_inicio, data_fim, descricao,
       arg_max(valor, (fiscal_year, filing_date, col_pos, row_pos)) AS valor
FROM relabelled GROUP BY ALL
