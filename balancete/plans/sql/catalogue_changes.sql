SELECT code_cvm,
       CASE WHEN listing_pos IS NULL THEN 'added' WHEN entry_pos IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.issuing_company AS old_issuer, n.issuing_company AS new_issuer,
       o.trading_name AS old_name, n.trading_name AS new_name
FROM (SELECT * FROM catalogue QUALIFY row_number() OVER (PARTITION BY code_cvm ORDER BY listing_pos) = 1) o
FULL JOIN (
    SELECT * FROM catalogue_snapshot
    QUALIFY row_number() OVER (PARTITION BY code_cvm ORDER BY snapshot_id DESC, entry_pos) = 1
) n USING (code_cvm)
WHERE code_cvm IS NOT NULL
    AND (change_kind <> 'changed' OR old_issuer IS DISTINCT FROM new_issuer OR old_name IS DISTINCT FROM new_name)
