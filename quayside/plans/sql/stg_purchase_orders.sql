SELECT field['purchase_order_id'] AS purchase_order_id,
       field['part_id'] AS part_id,
       field['qty']::INTEGER AS qty,
       field['supplier_id'] AS supplier_id,
       field['supplier_country'] AS supplier_country,
       field['lead_time_hours']::INTEGER AS lead_time_hours,
       field['eta']::TIMESTAMP AS eta,
       field['is_reorder']::BOOLEAN AS is_reorder,
       field['unit_cost']::DECIMAL(12, 2) AS unit_cost,
       field['total_cost']::DECIMAL(14, 2) AS total_cost,
       field['base_cost']::DECIMAL(12, 2) AS base_cost,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_purchase_orders'
