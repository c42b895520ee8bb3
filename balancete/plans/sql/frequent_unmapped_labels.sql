SELECT descricao, count(*) AS n_lines
FROM dados_relatorio
WHERE descricao NOT IN (SELECT unnest(labels) FROM standard_registry)
GROUP BY descricao HAVING count(*) * 200 >= (SELECT count(descricao) FROM dados_relatorio)
