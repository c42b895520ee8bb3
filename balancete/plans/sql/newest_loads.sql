-- The rows of each filing's most recent load.
SELECT * FROM filed_values QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id_empresa, filing_date)
