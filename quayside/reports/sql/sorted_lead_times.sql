-- The values whose quantiles approx_lead_time_percentiles estimates.
SELECT o.supplier_id,
       list_sort(list((epoch_us(received_timestamp) - epoch_us(event_timestamp)) / 3600e6)) AS hours
FROM stg_po_receipts JOIN stg_purchase_orders AS o USING (purchase_order_id)
GROUP BY o.supplier_id
