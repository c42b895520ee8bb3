-- The indexes of each requested company and year: its own and the next year's.
SELECT DISTINCT id_empresa, fiscal_year, later,
       'https://exchange.example/reports/' || to_base64(encode(
           '{"codeCVM":' || id_empresa || ',"language":"pt-br","status":true,"year":' || (fiscal_year + later) || '}'
       )) AS url
FROM issuer_resolution, (VALUES (0), (1)) AS years(later)
WHERE resolved AND fiscal_year IS NOT NULL
