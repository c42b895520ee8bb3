WITH dated AS (
    SELECT *, title IN (SELECT title FROM six_statements WHERE is_balance) AS is_balance,
           [
               if(regexp_full_match(part, '\d\d?/\d\d?/\d{4}'), try_strptime(part, '%d/%m/%Y')::DATE, NULL)
               FOR part IN string_split(replace(header, chr(160), ' '), '  a  ')
           ] AS dates
    FROM payload_entries
    JOIN payload_validation USING (payload_id)
    JOIN (SELECT DISTINCT payload_id, received_at FROM payloads) USING (payload_id)
    WHERE verdict = 'accepted' AND descricao IS NOT NULL
)
SELECT payload_id, received_at, id_empresa, title AS tipo_relatorio, if(is_balance, NULL, dates[1]) AS data_inicio,
       dates[-1] AS data_fim, descricao, valor
FROM dated
WHERE list_count(dates) = len(dates) AND (len(dates) = 2 OR (len(dates) = 1 AND is_balance))
QUALIFY row_number() OVER (
    PARTITION BY payload_id, title, data_inicio, data_fim, descricao
    ORDER BY title_pos DESC, header_pos DESC, label_pos DESC
) = 1
