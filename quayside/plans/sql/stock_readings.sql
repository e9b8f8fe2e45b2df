-- Every reported stock level of a part.
SELECT part_id, qty_on_hand, event_timestamp AS reported_at, source_event_id FROM stg_reorders
UNION ALL
SELECT part_id, new_qty_on_hand, received_timestamp, source_event_id FROM stg_po_receipts
