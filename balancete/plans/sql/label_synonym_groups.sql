WITH RECURSIVE used AS (
    SELECT id_empresa, tipo_relatorio, conta, descricao FROM filed_facts WHERE conta IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT filing_date) >= 2
), links AS (
    SELECT DISTINCT tipo_relatorio, a.descricao AS here, b.descricao AS there
    FROM used a JOIN used b USING (id_empresa, tipo_relatorio, conta) WHERE a.descricao <> b.descricao
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.tipo_relatorio, r.here, l.there
    FROM reached r JOIN links l ON l.tipo_relatorio = r.tipo_relatorio AND l.here = r.there
)
SELECT tipo_relatorio, here AS descricao, min(there) AS group_label, count(*) AS group_size FROM reached GROUP BY ALL
