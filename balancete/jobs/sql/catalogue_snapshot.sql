SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY page_number, pos) AS entry_pos,
       nullif(entry ->> 'issuingCompany', '') AS issuing_company,
       if(regexp_full_match(entry ->> 'codeCVM', '\d+'), try_cast(entry ->> 'codeCVM' AS BIGINT), NULL) AS code_cvm,
       nullif(entry ->> 'tradingName', '') AS trading_name, nullif(entry ->> 'segment', '') AS segmento
FROM good_listing_pages JOIN listing_completeness USING (snapshot_id), unnest(results) WITH ORDINALITY AS e(entry, pos)
WHERE complete AND page_number BETWEEN 1 AND greatest(total_pages, 1)
