WITH billing AS (
    SELECT order_id, min(invoice_timestamp) AS first_invoice, sum(amount) AS invoiced
    FROM stg_invoices
    GROUP BY order_id
),
progress AS (
    SELECT i.order_id, paid_at,
           sum(p.amount) OVER (PARTITION BY i.order_id ORDER BY paid_at) AS paid
    FROM stg_payments AS p JOIN stg_invoices AS i USING (invoice_id)
    WHERE paid_at IS NOT NULL AND p.amount IS NOT NULL
),
settled AS (
    SELECT order_id, min(paid_at) AS settled_at
    FROM progress JOIN billing USING (order_id)
    WHERE invoiced > 0 AND paid >= invoiced
    GROUP BY order_id
),
sent AS (SELECT order_id, min(event_timestamp) AS first_dispatch FROM dispatches GROUP BY order_id),
arrived AS (
    SELECT order_id, min(actual_datetime) AS first_delivery
    FROM load_orders JOIN stg_delivery_events USING (load_id)
    WHERE event_type = 'D'
    GROUP BY order_id
)
SELECT order_id, order_date, first_dispatch, first_delivery, first_invoice,
       coalesce(invoiced, 0)::DECIMAL(22, 2) AS invoiced, settled_at,
       (epoch_us(settled_at) - epoch_us(order_date)) / 86400e6 AS days_to_cash
FROM stg_orders
LEFT JOIN sent USING (order_id)
LEFT JOIN arrived USING (order_id)
LEFT JOIN billing USING (order_id)
LEFT JOIN settled USING (order_id)
