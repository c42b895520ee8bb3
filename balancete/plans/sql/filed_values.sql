-- The filed rows without copies, amounts that are not finite being null.
SELECT DISTINCT * REPLACE (if(isfinite(valor), valor, NULL) AS valor) FROM filed_facts
