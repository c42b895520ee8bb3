SELECT request_id, id_empresa, title, row_pos,
       list(header ORDER BY col_pos) AS headers, list(cell ORDER BY col_pos) AS cells
FROM annual_statement_as_filed
GROUP BY request_id, id_empresa, title, row_pos
