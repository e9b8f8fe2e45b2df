SELECT field['purchase_order_id'] AS purchase_order_id,
       field['part_id'] AS part_id,
       field['qty_ordered']::INTEGER AS qty_ordered,
       field['qty_received']::INTEGER AS qty_received,
       coalesce(field['qty_rejected']::INTEGER, 0) AS qty_rejected,
       field['supplier_id'] AS supplier_id,
       coalesce(field['was_partial_shipment']::BOOLEAN, false) AS was_partial_shipment,
       field['new_qty_on_hand']::INTEGER AS new_qty_on_hand,
       field['projected_eta']::TIMESTAMP AS projected_eta,
       field['actual_receipt_time']::TIMESTAMP AS actual_receipt_time,
       event_time AS received_timestamp,
       source_event_id
FROM unpacked_events
WHERE table_name = 'stg_po_receipts'
