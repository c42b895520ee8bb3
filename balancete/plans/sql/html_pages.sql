-- Readable responses without comments. Entities are decoded, except that those for < > " ' and & become the control
-- characters 1 to 5 so that they cannot be mistaken for markup. Only the common named entities are known.
SELECT origin, url, array_to_string([
           CASE WHEN regexp_full_match(piece, '&#?\w+;') THEN coalesce(translate(chr(coalesce(
               try_cast(replace(regexp_extract(piece, '&#(\w+);', 1), 'x', '0x') AS INT),
               MAP {'&lt;': 60, '&gt;': 62, '&quot;': 34, '&amp;': 38, '&nbsp;': 160, '&ccedil;': 231}[piece]
           )), '<>"''&', chr(1) || chr(2) || chr(3) || chr(4) || chr(5)), piece) ELSE piece END
           FOR piece IN regexp_extract_all(regexp_replace(content, '<!--.*?-->', '', 'gs'), '&#?\w+;|&|[^&]+')
       ], '') AS page,
       chr(1) || chr(2) || chr(3) || chr(4) || chr(5) AS masks, '<>"''&' AS masked
FROM landed_responses WHERE outcome = 'ok'
