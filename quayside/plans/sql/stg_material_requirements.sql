SELECT field['order_id'] AS order_id,
       field['product_id'] AS product_id,
       field['source'] AS source,
       field['required_by_date']::DATE AS required_by_date,
       field['requirements'] AS requirements,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_material_requirements'
