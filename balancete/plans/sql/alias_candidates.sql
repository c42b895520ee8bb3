WITH registered AS (
    SELECT metric, tipo_relatorio, descricao, rtrim(lower(strip_accents(descricao)), '0123456789') AS form,
           list_distinct([form[i:i + 2] FOR i IN range(1, length(form) - 1)]) AS grams
    FROM (SELECT *, unnest(labels) AS descricao FROM standard_registry)
)
SELECT metric, c.descricao,
       max(len(list_intersect(c.grams, r.grams)) / len(list_distinct(c.grams || r.grams))) AS similarity, n_companies
FROM (SELECT * FROM label_trigrams ANTI JOIN registered USING (tipo_relatorio, descricao)) c
JOIN registered r USING (tipo_relatorio)
GROUP BY ALL HAVING similarity >= 0.5
