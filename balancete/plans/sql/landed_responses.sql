WITH attempts AS (
    SELECT 'api' AS origin, url, if(status = 200 AND attempt <= 3, attempt, NULL) AS attempt, body FROM api_responses
    UNION ALL SELECT 'filing', url, attempt, body FROM filing_responses
), chosen AS (
    SELECT *, try(decode(body)) AS decoded FROM attempts
    QUALIFY row_number() OVER (PARTITION BY origin, url ORDER BY attempt IS NULL, attempt) = 1
)
SELECT origin, url, attempt,
       CASE WHEN attempt IS NULL THEN 'failed'
            WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty'
            WHEN decoded IS NULL THEN 'bad_encoding'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', decoded, NULL) AS content
FROM chosen
