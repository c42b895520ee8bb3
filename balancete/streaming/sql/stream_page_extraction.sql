SELECT * FROM statement_facts
