SELECT DISTINCT ON (part_id, reported_at::DATE)
       source_event_id AS snapshot_id, reported_at AS snapshot_time, part_id, qty_on_hand
FROM stock_readings SEMI JOIN dim_parts USING (part_id)
ORDER BY reported_at DESC, source_event_id DESC
