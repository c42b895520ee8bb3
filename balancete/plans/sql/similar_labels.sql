SELECT tipo_relatorio, a.descricao AS label_a, b.descricao AS label_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM (SELECT tipo_relatorio, descricao, len(grams) AS n, unnest(grams) AS gram FROM label_trigrams) a
JOIN (SELECT tipo_relatorio, descricao, len(grams) AS n, unnest(grams) AS gram FROM label_trigrams) b
    USING (tipo_relatorio, gram)
WHERE a.descricao < b.descricao
GROUP BY tipo_relatorio, a.descricao, b.descricao, a.n, b.n HAVING similarity >= 0.85
