WITH plans AS (
    SELECT *, date_trunc('month', plan_date)::DATE AS month_start
    FROM stg_sop_snapshots
    WHERE product_id IS NOT NULL
),
ordered AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start, sum(qty) AS qty
    FROM stg_orders
    GROUP BY ALL
),
produced AS (
    SELECT product_id, date_trunc('month', event_timestamp)::DATE AS month_start,
           sum(qty_produced) AS qty
    FROM stg_production_completions
    GROUP BY ALL
)
SELECT product_id, scenario, month_start, count(*) OVER revisions AS versions, demand_forecast_qty,
       supply_plan_qty, coalesce(ordered.qty, 0)::BIGINT AS ordered_qty,
       coalesce(produced.qty, 0)::BIGINT AS produced_qty,
       (ordered_qty - demand_forecast_qty)::DECIMAL(24, 2) AS demand_gap,
       (produced_qty - supply_plan_qty)::DECIMAL(24, 2) AS supply_gap
FROM plans
LEFT JOIN ordered USING (product_id, month_start)
LEFT JOIN produced USING (product_id, month_start)
WINDOW revisions AS (PARTITION BY product_id, scenario, month_start)
QUALIFY row_number() OVER (revisions ORDER BY event_timestamp DESC, source_event_id DESC) = 1
