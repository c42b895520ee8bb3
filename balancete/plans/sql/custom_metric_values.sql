-- with standard_registry = custom_registry
SELECT * FROM reporting_date_values
