SELECT url, arg_min(fetched_at, attempt) AS fetched_at FROM filing_responses GROUP BY url
