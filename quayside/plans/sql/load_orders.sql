-- One row per load and order that it carries.
SELECT load_id, order_id FROM stg_loads WHERE order_id IS NOT NULL
UNION SELECT load_id, unnest(order_ids) FROM stg_loads
