-- Every quarterly entry and the first annual one of each company and year whose two indexes are readable.
WITH readable AS (
    SELECT * FROM index_urls JOIN landed_objects USING (url)
    QUALIFY count(*) OVER (PARTITION BY id_empresa, fiscal_year) = 2
)
SELECT id_empresa, fiscal_year, 'ITR' AS kind, pos,
       try_strptime(split_part(entry ->> 'dateTimeReference', 'T', 1), '%Y-%m-%d')::DATE AS reference_date,
       entry ->> 'urlSearch' AS filing_url
FROM readable, unnest(json_extract(document, '$.itr[*]')) WITH ORDINALITY AS entries(entry, pos)
WHERE later = 0
UNION ALL
SELECT id_empresa, fiscal_year, 'DFP', 0, NULL, document ->> '$.dfp[0].urlSearch' FROM readable WHERE later = 1
