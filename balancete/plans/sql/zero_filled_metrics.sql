-- The trailing metrics with 0 for a missing one.
SELECT id_empresa, data_fim, coalesce(COLUMNS(* EXCLUDE (id_empresa, data_fim)), 0) FROM ttm_metrics
