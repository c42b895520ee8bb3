SELECT payload_id,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.company_name') IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
            WHEN code IS NULL THEN 'bad_code'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'OBJECT' OR misshapen THEN 'bad_data'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'accepted', code, NULL) AS id_empresa,
       if(verdict = 'accepted', document ->> 'company_name', NULL) AS nome_empresa
FROM (
    SELECT DISTINCT payload_id, try_cast(body AS JSON) AS document,
           if(regexp_full_match((document -> 'code_cvm')::VARCHAR, '-?\d+|"\d+"'),
              try_cast(document ->> 'code_cvm' AS BIGINT), NULL) AS code
    FROM payloads
)
LEFT JOIN (
    SELECT DISTINCT payload_id, true AS misshapen FROM payload_entries
    WHERE title_type NOT IN ('OBJECT', 'NULL') OR header_type <> 'OBJECT'
        OR amount_type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
) USING (payload_id)
