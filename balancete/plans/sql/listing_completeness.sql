WITH expected AS (
    SELECT snapshot_id, max(announced) AS total_pages,
           unnest(generate_series(1, greatest(max(announced), 1)))::INT AS page_number
    FROM (SELECT DISTINCT snapshot_id FROM listing_pages) LEFT JOIN good_listing_pages USING (snapshot_id)
    GROUP BY snapshot_id
)
SELECT snapshot_id, total_pages, count(results) AS good_pages, coalesce(sum(len(results)), 0)::BIGINT AS entries,
       min(page_number) FILTER (results IS NULL) AS first_bad_page, first_bad_page IS NULL AS complete
FROM expected LEFT JOIN good_listing_pages USING (snapshot_id, page_number)
GROUP BY snapshot_id, total_pages
