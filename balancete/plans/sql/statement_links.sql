WITH menus AS (
    SELECT *, regexp_extract(page, '(?is)<select[^>]* id=["'']cmbQuadro["''][^>]*>(.*?)</select>', 1) AS menu,
           regexp_extract_all(page, '(?is)<script[^>]*>(.*?)</script>', 1)[-1] AS script,
           regexp_extract_all(regexp_extract(script, 'location=[^'']*''([^'']*)''', 1), 'Versao=(.*)', 1)[1] AS token
    FROM html_pages WHERE origin = 'filing' AND starts_with(url, 'https://filings.example/filing?')
)
SELECT url AS filing_url, translate(regexp_replace(choice, '<[^>]*>', '', 'g'), masks, masked) AS title,
       'https://filings.example/' || arg_max(
           replace(translate(regexp_extract(choice, '(?i) value=["'']([^"'']*)', 1), masks, masked), ' ', '%20')
               || token,
           pos
       ) AS statement_url
FROM menus, unnest(regexp_extract_all(menu, '(?is)<option[^>]* value=.*?</option>')) WITH ORDINALITY AS o(choice, pos)
WHERE token IS NOT NULL
GROUP BY 1, 2
