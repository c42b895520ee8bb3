-- with reporting_date_values = own_calendar_values
SELECT * FROM fiscal_year_starts JOIN ttm_indicators USING (id_empresa, data_fim)
ORDER BY id_empresa, data_fim
