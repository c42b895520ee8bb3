-- Each stored company with the address of its detail record.
SELECT *, 'https://exchange.example/detail/'
              || to_base64(encode('{"codeCVM":"' || id_empresa || '","language":"pt-br"}')) AS url
FROM empresa
