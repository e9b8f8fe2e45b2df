SELECT source_event_id, plan_date, scenario, product_id, name AS product_name, demand_forecast_qty,
       supply_plan_qty, inventory_plan_qty, event_timestamp
FROM stg_sop_snapshots LEFT JOIN dim_products USING (product_id)
