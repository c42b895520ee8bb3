WITH required AS (
    SELECT id_empresa, filing_date, count(*)::INT AS n, if(n = 4, max(arrived), NULL) AS completed_at
    FROM (
        SELECT id_empresa, filing_date, tipo_relatorio, min(landed_at) AS arrived FROM filed_facts
        WHERE tipo_relatorio IN (SELECT tipo_relatorio FROM standard_registry) GROUP BY ALL
    )
    GROUP BY id_empresa, filing_date
)
SELECT id_empresa, filing_date, count(DISTINCT batch_id) AS n_batches, coalesce(n, 0) AS n_required,
       min(landed_at) AS first_landed_at, completed_at, (completed_at::DATE - filing_date)::INT AS lag_days
FROM filed_facts LEFT JOIN required USING (id_empresa, filing_date)
GROUP BY id_empresa, filing_date, n, completed_at
