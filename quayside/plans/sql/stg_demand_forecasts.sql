SELECT field['snapshot_date']::DATE AS snapshot_date,
       field['product_id'] AS product_id,
       field['forecast_qty']::DECIMAL(12, 2) AS forecast_qty,
       field['horizon_days']::INTEGER AS horizon_days,
       field['forecast_date']::DATE AS forecast_date,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_demand_forecasts'
