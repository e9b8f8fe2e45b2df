SELECT field['plan_date']::DATE AS plan_date,
       field['scenario'] AS scenario,
       field['product_id'] AS product_id,
       field['demand_forecast_qty']::DECIMAL(12, 2) AS demand_forecast_qty,
       field['supply_plan_qty']::DECIMAL(12, 2) AS supply_plan_qty,
       field['inventory_plan_qty']::DECIMAL(12, 2) AS inventory_plan_qty,
       event_time AS event_timestamp,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_sop_snapshots'
