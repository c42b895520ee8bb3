SELECT id_empresa, min(data_fim) AS first_date, max(data_fim) AS last_date, count(*)::INT AS n_quarters,
       avg(roic) AS mean_roic
FROM (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY id_empresa ORDER BY data_fim) AS streak
    FROM (
        SELECT *, date_diff('month', lag(data_fim) OVER (PARTITION BY id_empresa ORDER BY data_fim), data_fim)
                      IS DISTINCT FROM 3 AS is_start
        FROM ttm_indicators
        WHERE data_fim + 1 = date_trunc('quarter', data_fim + 1)
            AND capital_investido > 0 AND ebitda > 0 AND roic >= 0.10 AND divida_liquida_ebitda <= 3
    )
)
GROUP BY id_empresa, streak HAVING count(*) >= 4
