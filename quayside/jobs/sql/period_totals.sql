SELECT 'mart_orders_by_customer_month' AS mart_name, 'month' AS period_type,
       month_start AS period_start, count(*) AS row_count,
       sum(total_qty)::DECIMAL(24, 2) AS quantity
FROM mart_orders_by_customer_month
GROUP BY month_start
UNION ALL
SELECT 'mart_forecast_vs_actual', period_type, period_start, count(*),
       sum(actual_qty)::DECIMAL(24, 2)
FROM mart_forecast_vs_actual
GROUP BY period_type, period_start
