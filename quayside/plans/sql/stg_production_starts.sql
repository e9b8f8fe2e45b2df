SELECT field['job_id'] AS job_id,
       field['product_id'] AS product_id,
       field['status'] AS status,
       field['expected_completion']::TIMESTAMP AS expected_completion,
       event_time AS event_timestamp,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_production_starts'
