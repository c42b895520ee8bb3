-- Every distinct stored label with the trigrams of its normal form.
SELECT *, list_distinct([form[i:i + 2] FOR i IN range(1, length(form) - 1)]) AS grams
FROM (
    SELECT tipo_relatorio, descricao, rtrim(lower(strip_accents(descricao)), '0123456789') AS form,
           count(DISTINCT id_empresa) AS n_companies
    FROM stored_facts GROUP BY ALL
)
