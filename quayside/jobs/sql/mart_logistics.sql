SELECT load_id, order_id, route_id, origin_facility_id, destination_facility_id, customer_id,
       product_id, name AS product_name, qty, distance_miles, load_status, scheduled_pickup,
       scheduled_delivery, actual_delivery, on_time_flag AS delivery_on_time, created_at
FROM stg_loads
LEFT JOIN load_deliveries USING (load_id)
LEFT JOIN dim_routes USING (route_id)
LEFT JOIN dim_products USING (product_id)
