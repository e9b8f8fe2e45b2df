SELECT field['invoice_id'] AS invoice_id,
       field['order_id'] AS order_id,
       field['amount']::DECIMAL(12, 2) AS amount,
       field['paid_at']::TIMESTAMP AS paid_at,
       field['on_time']::BOOLEAN AS on_time,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_payments'
