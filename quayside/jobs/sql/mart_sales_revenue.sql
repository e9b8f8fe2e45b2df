SELECT i.invoice_id, i.order_id, i.customer_id, c.company_name AS customer_name,
       c.segment AS customer_segment, c.region AS customer_region, i.product_id,
       p.name AS product_name, p.type AS product_type, o.order_date,
       i.invoice_timestamp AS invoice_date, i.due_date, max(m.paid_at) AS paid_at, i.qty,
       o.unit_price, i.amount,
       try_cast(coalesce(sum(m.amount), 0) AS DECIMAL(12, 2)) AS amount_paid, i.currency,
       min(m.on_time) AS on_time_payment, i.source_event_id
FROM stg_invoices AS i
JOIN stg_orders AS o USING (order_id)
LEFT JOIN stg_payments AS m USING (invoice_id)
LEFT JOIN dim_customers AS c ON i.customer_id = c.customer_id
LEFT JOIN dim_products AS p ON i.product_id = p.product_id
GROUP BY ALL
HAVING amount_paid IS NOT NULL
