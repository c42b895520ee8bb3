SELECT * FROM (
    SELECT id_empresa, tipo_relatorio, coalesce(data_inicio, make_date(year(data_fim), 1, 1)) AS data_inicio, data_fim,
           descricao, valor, f.data_inicio IS NULL AS aligned
    FROM stored_facts f
    WHERE f.data_inicio IS NOT NULL OR tipo_relatorio IN (SELECT title FROM six_statements WHERE is_balance)
)
QUALIFY row_number() OVER (
    PARTITION BY id_empresa, tipo_relatorio, data_inicio, data_fim, descricao ORDER BY aligned DESC
) = 1
