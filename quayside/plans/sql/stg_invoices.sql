SELECT field['invoice_id'] AS invoice_id,
       field['order_id'] AS order_id,
       field['customer_id'] AS customer_id,
       field['product_id'] AS product_id,
       field['qty']::INTEGER AS qty,
       field['amount']::DECIMAL(12, 2) AS amount,
       field['currency'] AS currency,
       field['due_date']::TIMESTAMP AS due_date,
       event_time AS invoice_timestamp,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_invoices'
