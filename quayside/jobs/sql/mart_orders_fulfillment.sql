SELECT o.order_id, o.customer_id, company_name AS customer_name, region AS customer_region,
       o.product_id, name AS product_name, order_date, o.qty AS order_qty, o.unit_price, line_total,
       qty_backordered AS backorder_qty, backorder_timestamp,
       try_cast(coalesce(sum(s.qty), 0) AS INTEGER) AS shipped_qty,
       min(s.event_timestamp) AS ship_date,
       try_cast(coalesce(sum(s.amount), 0) AS DECIMAL(12, 2)) AS fulfillment_amount
FROM stg_orders AS o
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN stg_backorders USING (order_id)
LEFT JOIN stg_shipments AS s USING (order_id)
GROUP BY ALL
HAVING shipped_qty IS NOT NULL AND fulfillment_amount IS NOT NULL
