SELECT field['job_id'] AS job_id,
       field['product_id'] AS product_id,
       field['status'] AS status,
       field['qty_produced']::INTEGER AS qty_produced,
       field['new_qty_on_hand']::INTEGER AS new_qty_on_hand,
       event_time AS event_timestamp,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_production_completions'
