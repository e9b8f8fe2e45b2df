-- DuckDB divides decimals as doubles, so the percentage is worked out in whole hundredths.
WITH facts AS (
    SELECT product_id, forecast_date AS day, forecast_qty FROM stg_demand_forecasts
    UNION ALL BY NAME
    SELECT product_id, order_date::DATE AS day, qty, line_total FROM stg_orders
),
totals AS (
    SELECT product_id, period_type, date_trunc(period_type, day)::DATE AS period_start,
           coalesce(sum(forecast_qty), 0) AS forecast, coalesce(sum(qty), 0)::BIGINT AS actual,
           coalesce(sum(line_total), 0) AS amount
    FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM facts)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT *, ((actual - forecast) * 100)::HUGEINT AS gap, (forecast * 100)::HUGEINT AS base,
           sign(gap) * sign(base) * ((abs(gap) * 20000 + abs(base)) // nullif(2 * abs(base), 0))
               AS basis_points
    FROM totals
)
SELECT product_id, name AS product_name, period_type, period_start,
       forecast::DECIMAL(14, 2) AS forecast_qty, actual::DECIMAL(14, 2) AS actual_qty,
       (actual - forecast)::DECIMAL(14, 2) AS variance_qty,
       (basis_points::BIGINT * 0.01)::DECIMAL(8, 2) AS variance_pct,
       amount::DECIMAL(14, 2) AS actual_amount
FROM rated LEFT JOIN dim_products USING (product_id)
WHERE coalesce(abs(basis_points), 0) < 100000000
  AND greatest(abs(forecast), abs(actual), abs(actual - forecast), abs(amount)) < 1000000000000
