-- with catalogue = listed_catalogue
SELECT * FROM incoming_facts
