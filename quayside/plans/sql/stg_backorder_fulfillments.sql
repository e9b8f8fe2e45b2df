SELECT field['order_id'] AS order_id,
       field['customer_id'] AS customer_id,
       field['product_id'] AS product_id,
       field['qty_shipped']::INTEGER AS qty_shipped,
       field['qty_still_pending']::INTEGER AS qty_still_pending,
       field['original_order_qty']::INTEGER AS original_order_qty,
       field['remaining_stock']::INTEGER AS remaining_stock,
       field['allocation_source'] AS allocation_source,
       field['unit_price']::DECIMAL(12, 2) AS unit_price,
       field['amount']::DECIMAL(12, 2) AS amount,
       field['allocated_from_production_job_id'] AS allocated_from_production_job_id,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_backorder_fulfillments'
