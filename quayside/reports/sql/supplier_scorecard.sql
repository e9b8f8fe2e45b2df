SELECT supplier_id, date_trunc('quarter', order_date)::DATE AS quarter_start, supplier_name,
       count(*) AS purchase_orders, coalesce(sum(total_cost), 0)::DECIMAL(24, 2) AS spend,
       count(actual_receipt_time) AS received_orders,
       avg((actual_receipt_time <= eta)::INTEGER) AS on_time_rate,
       sum(qty_received) FILTER (qty IS NOT NULL)
           / nullif(sum(qty) FILTER (actual_receipt_time IS NOT NULL), 0) AS fill_rate,
       sum(qty_rejected) / nullif(sum(qty_received) + sum(qty_rejected), 0) AS reject_rate,
       avg(epoch_us(actual_receipt_time) - epoch_us(order_date)) / 3600e6 AS mean_lead_hours
FROM mart_procurement
GROUP BY ALL
