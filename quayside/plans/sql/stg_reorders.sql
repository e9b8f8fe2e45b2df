SELECT field['part_id'] AS part_id,
       field['qty_on_hand']::INTEGER AS qty_on_hand,
       field['reorder_point']::INTEGER AS reorder_point,
       field['net_position']::INTEGER AS net_position,
       field['order_qty']::INTEGER AS order_qty,
       source_event_id,
       event_time AS event_timestamp
FROM unpacked_events
WHERE table_name = 'stg_reorders'
