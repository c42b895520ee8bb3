WITH found AS (
    SELECT url, masks, masked,
           regexp_extract(page, '(?is)<table[^>]* id=["'']ctl00_cphPopUp_tbDados["''][^>]*>(.*?)</table>', 1) AS grid,
           regexp_extract_all(grid, '(?is)<thead[^>]*>(.*?)</thead>', 1)[1] AS head,
           regexp_extract_all(grid, '(?is)<tbody[^>]*>(.*?)</tbody>', 1)[1] AS body,
           head IS NOT NULL AND body IS NOT NULL AS sectioned
    FROM html_pages WHERE origin = 'filing' AND starts_with(url, 'https://filings.example/statement?')
), parsed AS (
    SELECT *, [
        regexp_extract_all(line, '(?is)<td[^>]*>(.*?)</td>', 1)
        FOR line IN regexp_extract_all(if(sectioned, body, grid), '(?is)<tr[^>]*>(.*?)</tr>', 1)
    ] AS lines
    FROM found
), split AS (
    SELECT url, masks, masked,
           if(sectioned, regexp_extract_all(head, '(?is)<th[^>]*>(.*?)</th>', 1), lines[1]) AS headers,
           if(sectioned, lines, lines[2:]) AS data_rows
    FROM parsed
), cells AS (
    SELECT url, masks, masked, row_pos, generate_subscripts(headers, 1) - 1 AS col_pos, unnest(headers) AS header,
           unnest(line) AS cell
    FROM (
        SELECT *, generate_subscripts(data_rows, 1) - 1 AS row_pos, unnest(data_rows) AS line
        FROM split WHERE list_max([len(r) FOR r IN data_rows]) <= len(headers)
    )
)
SELECT url AS statement_url, row_pos::INT AS row_pos, col_pos::INT AS col_pos,
       regexp_replace(
           translate(regexp_replace(COLUMNS(['header', 'cell']), '</?[a-zA-Z][^>]*>', '', 'g'), masks, masked),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
       )
FROM cells
