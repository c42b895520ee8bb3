WITH RECURSIVE known AS (
    SELECT code_cvm AS code, 'issuer' AS kind, issuing_company AS spelling FROM catalogue WHERE code_cvm IS NOT NULL
    UNION SELECT code_cvm, 'name', trading_name FROM catalogue WHERE code_cvm IS NOT NULL
    UNION SELECT id_empresa, 'name', nome_empresa FROM empresa
), links AS (
    SELECT a.code AS here, b.code AS there FROM known a JOIN known b USING (kind, spelling) WHERE spelling <> ''
), reached AS (
    SELECT code AS here, code AS there FROM known
    UNION
    SELECT r.here, l.there FROM reached r JOIN links l ON l.here = r.there
)
SELECT here AS id_empresa, min(there) AS group_id, count(*) AS group_size FROM reached GROUP BY here
