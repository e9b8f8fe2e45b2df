SELECT field['order_id'] AS order_id,
       field['customer_id'] AS customer_id,
       field['product_id'] AS product_id,
       event_time AS backorder_timestamp,
       field['qty_backordered']::INTEGER AS qty_backordered,
       field['original_order_qty']::INTEGER AS original_order_qty,
       field['reason'] AS reason,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_backorders'
