-- with incoming_facts = stream_payload_ingest
SELECT * FROM filing_ingest
