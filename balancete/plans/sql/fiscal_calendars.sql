WITH months AS (
    SELECT id_empresa, month(data_inicio)::INT AS start_month, count(DISTINCT data_inicio) AS n,
           max(data_inicio) AS newest
    FROM relatorio
    WHERE tipo_relatorio = 'Demonstração do Resultado' AND day(data_inicio) = 1
        AND data_fim + 1 = data_inicio + INTERVAL 1 YEAR
    GROUP BY ALL
)
SELECT id_empresa, coalesce(sum(n) OVER company, 0)::BIGINT AS full_years, start_month,
       start_month IN (1, 4) AS supported
FROM (SELECT DISTINCT id_empresa FROM relatorio WHERE id_empresa IS NOT NULL) LEFT JOIN months USING (id_empresa)
WINDOW company AS (PARTITION BY id_empresa)
QUALIFY row_number() OVER (company ORDER BY n DESC, newest DESC) = 1
