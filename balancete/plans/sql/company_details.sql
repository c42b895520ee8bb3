SELECT id_empresa, document IS NOT NULL AS found, document ->> 'code' AS ticker, parsed AS data_ipo,
       quoted IS NOT NULL AND parsed IS NULL AS bad_date
FROM (
    SELECT id_empresa, document, document ->> 'dateQuotation' AS quoted,
           if(regexp_full_match(quoted, '\d\d?/\d\d?/\d{4}'), try_strptime(quoted, '%d/%m/%Y')::DATE, NULL) AS parsed
    FROM detail_urls LEFT JOIN landed_objects USING (url)
)
