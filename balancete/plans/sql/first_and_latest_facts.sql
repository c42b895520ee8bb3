-- Each company twice, under a compound id: with its facts as first filed and as last filed.
SELECT {'company': f.id_empresa, 'version': version} AS id_empresa, tipo_relatorio, data_inicio, data_fim, descricao,
       valor
FROM filed_values f, (VALUES ('first'), ('latest')) AS versions(version)
WINDOW fact AS (PARTITION BY version, f.id_empresa, tipo_relatorio, data_inicio, data_fim, descricao)
QUALIFY row_number() OVER (fact ORDER BY filing_date, batch_id, fact_id) = if(version = 'first', 1, count(*) OVER fact)
