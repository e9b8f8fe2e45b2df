SELECT field['job_id'] AS job_id,
       field['product_id'] AS product_id,
       field['status'] AS status,
       field['production_duration_hours']::INTEGER AS production_duration_hours,
       field['qty_per_job']::INTEGER AS qty_per_job,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_production_jobs'
