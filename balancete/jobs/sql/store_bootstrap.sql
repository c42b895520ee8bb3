-- with empresa = first_companies
-- with stored_facts = first_facts
SELECT c.* EXCLUDE (outcome), coalesce(n_facts, 0) AS n_facts, i.* EXCLUDE (id_empresa)
FROM company_enrichment c
LEFT JOIN (SELECT id_empresa, count(*) AS n_facts FROM stored_facts GROUP BY ALL) n ON n.id_empresa = c.id_empresa
LEFT JOIN ttm_indicators i ON i.id_empresa = c.id_empresa
