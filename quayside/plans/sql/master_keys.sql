-- The id of every sound master record.
SELECT 'dim_suppliers' AS table_name, supplier_id AS row_key, record_no FROM sound_suppliers
UNION ALL SELECT 'dim_customers', customer_id, record_no FROM sound_customers
UNION ALL SELECT 'dim_parts', part_id, record_no FROM sound_parts
UNION ALL SELECT 'dim_facilities', facility_id, record_no FROM sound_facilities
UNION ALL SELECT 'dim_products', product_id, record_no FROM sound_products
UNION ALL SELECT 'dim_routes', route_id, record_no FROM sound_routes
