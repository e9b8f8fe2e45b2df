SELECT field['order_id'] AS order_id,
       field['customer_id'] AS customer_id,
       field['product_id'] AS product_id,
       event_time AS order_date,
       field['qty']::INTEGER AS qty,
       field['unit_price']::DECIMAL(10, 2) AS unit_price,
       field['line_total']::DECIMAL(12, 2) AS line_total,
       field['promo_id'] AS promo_id,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_orders'
