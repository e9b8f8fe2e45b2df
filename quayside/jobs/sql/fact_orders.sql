WITH sent AS (SELECT order_id, sum(qty) AS dispatched FROM dispatches GROUP BY order_id)
SELECT order_id, customer_id, order_date, line_total AS total_amount,
       CASE
           WHEN coalesce(dispatched, 0) >= qty THEN 'fulfilled'
           WHEN order_id IN (SELECT order_id FROM stg_backorders) THEN 'backordered'
           WHEN dispatched > 0 THEN 'partial'
           ELSE 'open'
       END AS status
FROM stg_orders LEFT JOIN sent USING (order_id)
