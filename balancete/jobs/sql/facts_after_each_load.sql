-- A company as it stands after each load that touches it counts as a company of its own.
SELECT {'company': f.id_empresa, 'step': t.step} AS id_empresa, tipo_relatorio, data_inicio, data_fim, descricao, valor
FROM loaded_facts f
JOIN (SELECT DISTINCT id_empresa, step FROM loaded_facts WHERE step > 0) t
    ON t.id_empresa = f.id_empresa AND f.step <= t.step
QUALIFY f.step = max(f.step) OVER (PARTITION BY f.id_empresa, t.step, tipo_relatorio, data_inicio, data_fim, descricao)
