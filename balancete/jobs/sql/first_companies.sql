-- with catalogue = listed_catalogue
SELECT id_empresa, nome_empresa, NULL::VARCHAR AS ticker, NULL::DATE AS data_ipo, NULL::VARCHAR AS url_imagem
FROM issuer_resolution
WHERE id_empresa IN (SELECT id_empresa FROM filing_selection)
QUALIFY request_id = min(request_id) OVER (PARTITION BY id_empresa)
