-- with stored_facts = overlaid_facts
SELECT * FROM ttm_indicators
