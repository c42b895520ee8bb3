SELECT url, 'index' AS kind FROM index_urls
UNION SELECT url, 'detail' FROM detail_urls WHERE ticker IS NULL OR data_ipo IS NULL OR url_imagem IS NULL
UNION SELECT 'https://quotes.example/symbols/' || upper(ticker), 'ticker' FROM empresa
WHERE ticker IS NOT NULL AND url_imagem IS NULL
UNION SELECT 'https://exchange.example/listing/'
                 || to_base64(encode('{"language":"pt-br","pageNumber":' || page || ',"pageSize":100}')), 'listing'
FROM (SELECT unnest(generate_series(1, greatest(max(total_pages), 1))) AS page FROM listing_completeness)
