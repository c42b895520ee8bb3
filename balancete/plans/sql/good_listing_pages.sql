-- The listing pages that are good, with their entries and, on page 1, the announced number of pages.
SELECT snapshot_id, page_number, json_extract(document, '$.results[*]') AS results,
       if(page_number = 1, try_cast(document ->> '$.page.totalPages' AS INT), NULL) AS announced
FROM (
    SELECT DISTINCT snapshot_id, page_number, try_cast(body AS JSON) AS document FROM listing_pages WHERE status = 200
)
WHERE json_type(document, '$.results') = 'ARRAY'
    AND (page_number <> 1 OR json_type(document, '$.page.totalPages') IN ('BIGINT', 'UBIGINT'))
