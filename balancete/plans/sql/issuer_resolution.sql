SELECT request_id, issuer, fiscal_year, code_cvm AS id_empresa, trading_name AS nome_empresa,
       code_cvm IS NOT NULL AS resolved
FROM ingest_requests LEFT JOIN catalogue ON issuing_company = issuer
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY listing_pos) = 1
