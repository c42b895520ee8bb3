SELECT CASE WHEN starts_with(url, 'https://exchange.example/reports/') THEN 'index'
            WHEN starts_with(url, 'https://exchange.example/detail/') THEN 'detail'
            WHEN starts_with(url, 'https://quotes.example/symbols/') THEN 'ticker'
            ELSE 'other' END AS kind,
       date_trunc('hour', fetched_at) AS hour_start,
       count(*) AS n_attempts,
       count(*) FILTER (status = 200) AS n_ok,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status IS NULL) AS n_timeouts,
       count(*) FILTER (attempt > 1) AS n_retries,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
