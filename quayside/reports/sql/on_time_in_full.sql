WITH sent AS (SELECT order_id, sum(qty) AS dispatched FROM dispatches GROUP BY order_id),
carried AS (
    SELECT order_id, bool_and(coalesce(on_time_flag, false)) AS punctual
    FROM load_orders LEFT JOIN load_deliveries USING (load_id)
    GROUP BY order_id
)
SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
       count(*) FILTER (coalesce(dispatched, 0) >= qty) AS in_full,
       count(*) FILTER (punctual) AS on_time,
       count(*) FILTER (punctual AND coalesce(dispatched, 0) >= qty) AS otif,
       otif / count(*) AS otif_rate
FROM stg_orders LEFT JOIN sent USING (order_id) LEFT JOIN carried USING (order_id)
GROUP BY customer_id, month_start
