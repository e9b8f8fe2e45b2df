SELECT source_event_id, product_id, name AS product_name, snapshot_date, forecast_date,
       horizon_days, forecast_qty, event_timestamp
FROM stg_demand_forecasts LEFT JOIN dim_products USING (product_id)
