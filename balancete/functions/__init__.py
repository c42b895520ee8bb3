"""Column expressions for the formats found in filings: HTML, JSON, Brazilian amounts and dates, account labels."""
