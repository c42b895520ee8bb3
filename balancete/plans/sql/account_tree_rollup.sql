WITH accounts AS (
    SELECT *, dense_rank() OVER (ORDER BY id_empresa, filing_date, tipo_relatorio, data_inicio, data_fim) AS sheet
    FROM newest_loads WHERE conta IS NOT NULL
    QUALIFY fact_id
        = max(fact_id) OVER (PARTITION BY id_empresa, filing_date, tipo_relatorio, data_inicio, data_fim, conta)
), leaves AS (
    SELECT * FROM accounts a ANTI JOIN accounts b ON a.sheet = b.sheet AND starts_with(b.conta, a.conta || '.')
)
SELECT *, abs(valor - leaf_sum) <= 1 AS adds_up
FROM (
    SELECT a.id_empresa, a.filing_date, a.tipo_relatorio, a.data_inicio, a.data_fim, a.conta, a.valor,
           count(*) AS n_leaves, coalesce(sum(l.valor), 0) AS leaf_sum
    FROM accounts a JOIN leaves l ON a.sheet = l.sheet AND starts_with(l.conta, a.conta || '.')
    GROUP BY ALL
)
