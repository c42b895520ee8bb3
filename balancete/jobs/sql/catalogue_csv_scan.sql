SELECT listing_pos, nullif(issuing_company, '') AS issuing_company, code_cvm, nullif(trading_name, '') AS trading_name,
       nullif(segmento, '') AS segmento
FROM catalogue
