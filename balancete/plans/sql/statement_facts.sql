WITH lines AS (
    SELECT statement_url, row_pos, list(cell ORDER BY col_pos) AS cells FROM statement_cells GROUP BY ALL
), amounts AS (
    SELECT *, cells[label_pos + 1] AS wording, replace(replace(cells[col_pos + 1], '.', ''), ',', '.') AS amount,
           row_number() OVER (PARTITION BY filing_url, title, col_pos, cells[label_pos + 1] ORDER BY row_pos) - 1
               AS seen
    FROM statement_columns JOIN lines USING (statement_url)
)
SELECT filing_url, title AS tipo_relatorio, row_pos, col_pos, cells[code_pos + 1] AS conta,
       concat(wording, nullif(seen, 0)) AS descricao, data_inicio, data_fim,
       if(regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(amount AS DOUBLE), 0) AS valor
FROM amounts WHERE wording IS NOT NULL AND data_fim IS NOT NULL
