SELECT id_empresa, count(DISTINCT id_relatorio) AS n_reports, count(id_dado) AS n_lines
FROM relatorio LEFT JOIN dados_relatorio USING (id_relatorio)
GROUP BY id_empresa
