-- The events whose payload is a JSON object.
SELECT * FROM fact_events
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
