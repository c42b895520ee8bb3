SELECT *, if(valor > next_valor, 'high', 'low') AS direction
FROM (
    SELECT id_empresa, data_fim, valor, lag(valor) OVER dates AS previous_valor, lead(valor) OVER dates AS next_valor
    FROM metric_series WHERE metric = 'ativo_total' AND valor > 0
    WINDOW dates AS (PARTITION BY id_empresa ORDER BY data_fim)
)
WHERE (valor >= 100 * previous_valor AND valor >= 100 * next_valor)
    OR (previous_valor >= 100 * valor AND next_valor >= 100 * valor)
