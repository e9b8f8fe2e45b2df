WITH expected AS (
    SELECT product_id, horizon_days, date_trunc('month', forecast_date)::DATE AS month_start,
           sum(forecast_qty) AS forecast
    FROM stg_demand_forecasts
    WHERE product_id IS NOT NULL AND horizon_days IS NOT NULL AND forecast_qty IS NOT NULL
    GROUP BY ALL
),
ordered AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start,
           sum(qty)::BIGINT AS qty
    FROM stg_orders
    GROUP BY ALL
)
SELECT product_id, horizon_days, count(*)::INTEGER AS months,
       sum(forecast)::DECIMAL(22, 2) AS forecast_qty, coalesce(sum(qty), 0)::BIGINT AS actual_qty,
       sum(abs(forecast - coalesce(qty, 0)))::DOUBLE / nullif(actual_qty, 0) AS wape,
       (forecast_qty - actual_qty)::DOUBLE / nullif(actual_qty, 0) AS bias
FROM expected LEFT JOIN ordered USING (product_id, month_start)
WHERE month_start < (SELECT date_trunc('month', max(event_time)) FROM fact_events)
GROUP BY product_id, horizon_days
