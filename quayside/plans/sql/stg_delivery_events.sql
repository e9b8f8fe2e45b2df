SELECT field['event_id'] AS event_id,
       field['load_id'] AS load_id,
       field['event_type'] AS event_type,
       field['facility_id'] AS facility_id,
       event_time AS event_timestamp,
       field['scheduled_datetime']::TIMESTAMP AS scheduled_datetime,
       field['actual_datetime']::TIMESTAMP AS actual_datetime,
       field['detention_minutes']::INTEGER AS detention_minutes,
       field['on_time_flag']::BOOLEAN AS on_time_flag,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_delivery_events'
