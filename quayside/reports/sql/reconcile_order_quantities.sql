WITH sent AS (SELECT order_id, sum(qty) AS dispatched FROM dispatches GROUP BY order_id),
billed AS (SELECT order_id, sum(qty) AS invoiced FROM stg_invoices GROUP BY order_id)
SELECT order_id, qty AS ordered_qty, coalesce(dispatched, 0)::BIGINT AS dispatched_qty,
       coalesce(invoiced, 0)::BIGINT AS invoiced_qty,
       CASE
           WHEN source_event_id IS NULL THEN 'no_order'
           WHEN dispatched_qty > ordered_qty THEN 'over_dispatched'
           WHEN invoiced_qty > dispatched_qty THEN 'over_invoiced'
           WHEN invoiced_qty < dispatched_qty THEN 'under_invoiced'
       END AS finding
FROM stg_orders FULL JOIN sent USING (order_id) FULL JOIN billed USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
