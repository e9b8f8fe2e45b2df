SELECT field['load_id'] AS load_id,
       field['order_id'] AS order_id,
       coalesce(field['order_ids'], '[]')::JSON::VARCHAR[] AS order_ids,
       field['customer_id'] AS customer_id,
       field['route_id'] AS route_id,
       field['product_id'] AS product_id,
       field['qty']::INTEGER AS qty,
       field['weight_lbs']::DECIMAL(10, 2) AS weight_lbs,
       field['pieces']::INTEGER AS pieces,
       field['load_status'] AS load_status,
       field['scheduled_pickup']::TIMESTAMP AS scheduled_pickup,
       field['scheduled_delivery']::TIMESTAMP AS scheduled_delivery,
       field['actual_delivery']::TIMESTAMP AS actual_delivery,
       field['created_at']::TIMESTAMP AS created_at,
       field['distance_miles']::INTEGER AS distance_miles,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_loads'
