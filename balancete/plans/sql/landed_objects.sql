-- The lookups that were answered with a JSON object.
SELECT url, try_cast(content AS JSON) AS document FROM landed_responses
WHERE origin = 'api' AND json_type(document) = 'OBJECT'
