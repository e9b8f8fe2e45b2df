WITH components AS (
    SELECT product_id, unnest(section.components, recursive := true)
    FROM (SELECT product_id, unnest(bom) AS section FROM raw_bom)
)
SELECT component_id AS part_id, date_trunc('week', order_date)::DATE AS week_start,
       count(DISTINCT order_id) AS orders, sum(o.qty::BIGINT * c.qty)::BIGINT AS required_qty,
       (required_qty * any_value(standard_cost))::DECIMAL(30, 2) AS required_cost
FROM stg_orders AS o
JOIN components AS c USING (product_id)
LEFT JOIN dim_parts AS p ON p.part_id = component_id
WHERE o.qty IS NOT NULL AND c.qty IS NOT NULL AND component_id IS NOT NULL
GROUP BY component_id, week_start
