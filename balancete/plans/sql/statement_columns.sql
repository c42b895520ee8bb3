-- The amount columns of each linked statement; data_fim is null where the header is refused.
WITH headers AS (
    SELECT *, min(col_pos) FILTER (header = 'Descrição') OVER (PARTITION BY statement_url) AS label_pos,
           min(col_pos) FILTER (header = 'Conta') OVER (PARTITION BY statement_url) AS code_pos,
           [
               if(regexp_full_match(part, '\d\d?/\d\d?/\d{4}'), try_strptime(part, '%d/%m/%Y')::DATE, NULL)
               FOR part IN string_split(replace(header, chr(160), ' '), '  a  ')
           ] AS dates
    FROM (SELECT DISTINCT statement_url, col_pos, header FROM statement_cells)
)
SELECT filing_url, title, statement_url, col_pos, label_pos, code_pos, if(is_balance, NULL, dates[1]) AS data_inicio,
       if(list_count(dates) = len(dates) AND (len(dates) = 2 OR (len(dates) = 1 AND is_balance)), dates[-1], NULL)
           AS data_fim
FROM statement_links JOIN six_statements USING (title) JOIN headers USING (statement_url)
WHERE col_pos <> label_pos AND col_pos IS DISTINCT FROM code_pos
