SELECT DISTINCT id_empresa, data_fim,
       make_date(year(data_fim) - if(month(data_fim) < start_month, 1, 0), start_month, 1) AS fiscal_year_start
FROM metric_series JOIN fiscal_calendars USING (id_empresa)
WHERE metric = 'receita_liquida'
