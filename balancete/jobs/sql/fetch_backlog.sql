WITH needed AS (
    SELECT 'api' AS origin, kind, url FROM fetch_requests WHERE kind <> 'listing'
    UNION SELECT 'filing', 'filing', filing_url FROM filing_discovery
    UNION SELECT 'filing', 'statement', statement_url
    FROM filing_discovery JOIN statement_links USING (filing_url) JOIN six_statements USING (title)
), tried AS (
    SELECT 'api' AS origin, * FROM api_responses UNION ALL SELECT 'filing', * FROM filing_responses
)
SELECT kind, url, count(DISTINCT attempt) AS attempts, max(fetched_at) AS last_fetched_at
FROM needed
ANTI JOIN (SELECT origin, url FROM landed_responses WHERE outcome = 'ok') USING (origin, url)
LEFT JOIN tried USING (origin, url)
GROUP BY kind, url
