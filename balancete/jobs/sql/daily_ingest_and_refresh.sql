-- with stored_facts = requested_company_facts
SELECT * FROM refreshed_indicators
