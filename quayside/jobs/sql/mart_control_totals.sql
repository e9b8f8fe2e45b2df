WITH totals(mart_name, row_count, total) AS (
    SELECT 'mart_sales_revenue', count(*), sum(amount_paid) FROM mart_sales_revenue
    UNION ALL
    SELECT 'mart_orders_fulfillment', count(*), sum(shipped_qty)::BIGINT
    FROM mart_orders_fulfillment
    UNION ALL
    SELECT 'mart_logistics', count(*), sum(qty)::BIGINT FROM mart_logistics
    UNION ALL
    SELECT 'mart_procurement', count(*), sum(qty_received)::BIGINT FROM mart_procurement
    UNION ALL
    SELECT 'mart_production', count(*), sum(qty_produced)::BIGINT FROM mart_production
    UNION ALL
    SELECT 'mart_demand_forecasts', count(*), sum(forecast_qty) FROM mart_demand_forecasts
    UNION ALL
    SELECT 'mart_sop_snapshots', count(*), sum(supply_plan_qty) FROM mart_sop_snapshots
    UNION ALL
    SELECT 'mart_orders_by_customer_month', count(*), sum(total_amount)
    FROM mart_orders_by_customer_month
    UNION ALL
    SELECT 'mart_forecast_vs_actual', count(*), sum(variance_qty) FROM mart_forecast_vs_actual
)
SELECT mart_name, row_count, coalesce(total, 0)::DECIMAL(24, 2) AS control_total FROM totals
