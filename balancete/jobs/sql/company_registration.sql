WITH mentions AS (
    SELECT DISTINCT id_empresa, nome_empresa, received_at, payload_id
    FROM payload_validation JOIN payloads USING (payload_id) WHERE verdict = 'accepted'
), registered AS (
    SELECT id_empresa, nome_empresa, false AS inserted FROM empresa
    UNION ALL
    SELECT id_empresa, arg_min(nome_empresa, (received_at, payload_id)), true
    FROM mentions ANTI JOIN empresa USING (id_empresa) GROUP BY id_empresa
)
SELECT *,
       EXISTS (FROM mentions m WHERE m.id_empresa = r.id_empresa AND m.nome_empresa IS DISTINCT FROM r.nome_empresa)
           AS other_name_seen,
       count(nome_empresa) OVER (PARTITION BY nome_empresa) > 1 AS name_shared
FROM registered r
