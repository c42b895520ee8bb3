-- The indicator table after an upsert of the trailing indicators, without the audit time.
SELECT id_empresa, data_fim, tempo_analisado, c.* EXCLUDE (id_empresa, data_fim, tempo_analisado),
       if(s.id_empresa IS NULL, 'inserted', 'updated') AS merge_action
FROM (SELECT *, 12 AS tempo_analisado FROM ttm_indicators) c
LEFT JOIN indicadores s USING (id_empresa, data_fim, tempo_analisado)
UNION ALL BY NAME
SELECT * EXCLUDE (ultima_atualizacao), 'kept' AS merge_action
FROM indicadores s
ANTI JOIN ttm_indicators c ON s.id_empresa = c.id_empresa AND s.data_fim = c.data_fim AND s.tempo_analisado = 12
