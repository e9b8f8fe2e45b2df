-- The events that belong to a staging table, with its name.
SELECT * FROM fact_events
JOIN (SELECT DISTINCT event_type, table_name FROM payload_fields) USING (event_type)
