-- Each order that is the lowest on all of its loads floods its id through shared loads.
WITH RECURSIVE ties AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY load_id) AS other FROM load_orders
),
edges AS (SELECT * FROM ties UNION SELECT other, order_id FROM ties),
reached(order_id, seed) AS (
    SELECT order_id, order_id FROM ties GROUP BY order_id HAVING min(other) = order_id
    UNION
    SELECT other, seed FROM reached JOIN edges USING (order_id) WHERE other > seed
),
members AS (SELECT order_id, min(seed) AS group_id FROM reached GROUP BY order_id),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders,
           count(DISTINCT load_id) AS group_loads
    FROM members JOIN load_orders USING (order_id)
    GROUP BY group_id
)
SELECT order_id, group_id, group_orders, group_loads FROM members JOIN sizes USING (group_id)
