SELECT url[length('https://quotes.example/symbols/') + 1:] AS ticker,
       translate(regexp_extract_all(
           regexp_extract(page, '(?i:<img[^>]* class=)["'']logo xlarge["''][^>]*>'), '(?i) src=["'']([^"'']*)', 1
       )[1], masks, masked) AS url_imagem
FROM html_pages WHERE origin = 'api' AND starts_with(url, 'https://quotes.example/symbols/')
