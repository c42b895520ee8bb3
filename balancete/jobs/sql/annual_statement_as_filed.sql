SELECT request_id, r.id_empresa, title, row_pos, col_pos, header, cell
FROM ingest_requests
JOIN issuer_resolution r USING (request_id)
JOIN index_urls u ON u.id_empresa = r.id_empresa AND u.fiscal_year = r.fiscal_year AND later = 0
JOIN landed_objects USING (url)
JOIN statement_links ON filing_url = (document ->> '$.dfp[0].urlSearch')
JOIN statement_cells USING (statement_url)
WHERE title = statement_title OR (statement_title IS NULL AND title IN (SELECT title FROM six_statements))
