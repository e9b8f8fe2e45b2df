-- Per delivered load, the delivery stop that was logged first.
SELECT DISTINCT ON (load_id) load_id, on_time_flag, actual_datetime
FROM stg_delivery_events
WHERE event_type = 'D'
ORDER BY source_event_id
