SELECT f.table_name, e.event_id AS source_event_id, f.name AS column_name,
       if(v.name IS NULL, 'absent', 'null') AS problem
FROM object_events AS e
JOIN payload_fields AS f ON f.event_type = e.event_type AND f.is_required
LEFT JOIN payload_values AS v ON v.event_id = e.event_id AND v.name = f.name
WHERE v.written IS NULL
