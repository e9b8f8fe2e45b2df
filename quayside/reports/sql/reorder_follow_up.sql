SELECT DISTINCT ON (t.source_event_id)
       t.source_event_id, t.part_id, t.event_timestamp AS triggered_at, o.purchase_order_id,
       (epoch_us(o.event_timestamp) - epoch_us(t.event_timestamp)) / 3600e6 AS hours_to_order,
       r.received_timestamp AS first_receipt
FROM stg_reorders AS t
LEFT JOIN (SELECT * FROM stg_purchase_orders WHERE is_reorder) AS o
  ON o.part_id = t.part_id
 AND o.event_timestamp BETWEEN t.event_timestamp AND t.event_timestamp + INTERVAL 168 HOUR
LEFT JOIN stg_po_receipts AS r ON r.purchase_order_id = o.purchase_order_id
ORDER BY o.event_timestamp, o.source_event_id, r.received_timestamp
