-- The nested data of every payload, flattened with the JSON type and document position at each level.
WITH documents AS (SELECT DISTINCT payload_id, try_cast(body AS JSON) -> 'data' AS data FROM payloads),
statements AS (
    SELECT payload_id, t.key AS title, t.id AS title_pos, t.type AS title_type, t.value
    FROM documents, json_each(data) t
), periods AS (
    SELECT payload_id, title_pos, h.key AS header, h.id AS header_pos, h.type AS header_type, h.value
    FROM statements s, json_each(s.value) h WHERE title_type = 'OBJECT'
), amounts AS (
    SELECT payload_id, title_pos, header_pos, l.key AS descricao, l.id AS label_pos, l.type AS amount_type,
           try_cast(l.value AS DOUBLE) AS valor
    FROM periods p, json_each(p.value) l WHERE header_type = 'OBJECT'
)
SELECT * EXCLUDE (value)
FROM statements LEFT JOIN periods USING (payload_id, title_pos)
LEFT JOIN amounts USING (payload_id, title_pos, header_pos)
