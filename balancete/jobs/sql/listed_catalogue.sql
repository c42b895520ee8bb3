SELECT row_number() OVER (ORDER BY snapshot_id DESC, entry_pos) AS listing_pos, * EXCLUDE (snapshot_id, entry_pos)
FROM catalogue_snapshot
