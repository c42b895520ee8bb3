WITH detailed AS (
    SELECT id_empresa, nome_empresa, coalesce(e.ticker, d.ticker) AS ticker,
           coalesce(e.data_ipo, d.data_ipo) AS data_ipo, url_imagem,
           CASE WHEN e.ticker IS NOT NULL AND e.data_ipo IS NOT NULL AND url_imagem IS NOT NULL THEN 'complete'
                WHEN NOT found THEN 'lookup_failed'
                WHEN e.data_ipo IS NULL AND bad_date THEN 'bad_date'
                ELSE 'looked_up' END AS outcome
    FROM empresa e JOIN company_details d USING (id_empresa)
)
SELECT d.* REPLACE (coalesce(d.url_imagem, l.url_imagem) AS url_imagem)
FROM detailed d LEFT JOIN logo_urls l ON l.ticker = upper(d.ticker) AND outcome = 'looked_up'
