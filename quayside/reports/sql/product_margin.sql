WITH prices AS (
    SELECT part_id, event_timestamp, arg_max(unit_cost, source_event_id) AS unit_cost
    FROM stg_purchase_orders WHERE unit_cost IS NOT NULL GROUP BY ALL
),
priced AS (
    SELECT order_id, c.qty, coalesce(p.unit_cost, standard_cost)::DECIMAL(38, 2) AS price
    FROM stg_orders AS o
    JOIN listed_components AS c USING (product_id)
    LEFT JOIN dim_parts AS d ON d.part_id = c.part_id
    ASOF LEFT JOIN prices AS p ON p.part_id = c.part_id AND o.order_date >= p.event_timestamp
),
costs AS (
    SELECT order_id, sum(qty * price) AS unit_cost FROM priced
    GROUP BY ALL HAVING count(price) = count(*)
)
SELECT product_id, date_trunc('month', order_date)::DATE AS month_start,
       count(*) AS orders, count(unit_cost) AS costed_orders,
       coalesce(sum(line_total) FILTER (unit_cost IS NOT NULL), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(qty * unit_cost), 0)::DECIMAL(36, 2) AS material_cost,
       (revenue - material_cost)::DECIMAL(36, 2) AS margin,
       margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM stg_orders AS o
LEFT JOIN costs ON costs.order_id = o.order_id AND qty IS NOT NULL AND line_total IS NOT NULL
WHERE product_id IS NOT NULL
GROUP BY product_id, month_start
