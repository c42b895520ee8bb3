-- The segment of each code's first catalogue entry.
SELECT code_cvm AS id_empresa, segmento FROM catalogue
QUALIFY listing_pos = min(listing_pos) OVER (PARTITION BY code_cvm)
