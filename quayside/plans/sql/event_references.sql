-- Every non-null reference that an event makes.
SELECT table_name, event_id AS source_event_id, name AS column_name, parent_table,
       value AS parent_key
FROM payload_values
WHERE parent_table IS NOT NULL AND value IS NOT NULL
