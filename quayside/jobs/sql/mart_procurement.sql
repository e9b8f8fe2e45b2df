SELECT o.purchase_order_id, o.part_id, p.name AS part_name, o.supplier_id, s.name AS supplier_name,
       coalesce(o.supplier_country, country) AS supplier_country, event_timestamp AS order_date,
       qty, unit_cost, total_cost, lead_time_hours, eta, is_reorder,
       coalesce(sum(r.qty_received), 0)::INTEGER AS qty_received,
       coalesce(sum(r.qty_rejected), 0)::INTEGER AS qty_rejected,
       max(r.received_timestamp) AS actual_receipt_time
FROM stg_purchase_orders AS o
LEFT JOIN dim_parts AS p USING (part_id)
LEFT JOIN dim_suppliers AS s USING (supplier_id)
LEFT JOIN stg_po_receipts AS r USING (purchase_order_id)
GROUP BY ALL
HAVING try_cast(coalesce(sum(r.qty_received), 0) AS INTEGER) IS NOT NULL
   AND try_cast(coalesce(sum(r.qty_rejected), 0) AS INTEGER) IS NOT NULL
