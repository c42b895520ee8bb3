WITH periods AS (
    SELECT * FROM metric_series
    WHERE kind = 'flow' AND valor IS NOT NULL AND data_inicio = date_trunc('quarter', data_inicio)
        AND data_fim + 1 = date_trunc('quarter', data_fim + 1) AND data_fim > data_inicio
), found AS (
    SELECT id_empresa, metric, data_inicio, data_fim, valor, 'reported' AS origin
    FROM periods WHERE data_inicio = date_trunc('quarter', data_fim)
    UNION ALL
    SELECT id_empresa, metric, data_inicio, a.data_fim, a.valor - b.valor, 'derived'
    FROM periods a JOIN periods b USING (id_empresa, metric, data_inicio)
    WHERE b.data_fim + 1 = date_trunc('quarter', a.data_fim)
)
SELECT id_empresa, metric, data_fim AS quarter_end, valor, origin FROM found
QUALIFY row_number() OVER (PARTITION BY id_empresa, metric, data_fim ORDER BY origin DESC, data_inicio) = 1
