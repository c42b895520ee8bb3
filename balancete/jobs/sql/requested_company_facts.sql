-- The store after the filing ingest, for the requested companies only.
SELECT * FROM filing_ingest WHERE id_empresa IN (SELECT id_empresa FROM issuer_resolution)
