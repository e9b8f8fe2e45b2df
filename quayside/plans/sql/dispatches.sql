-- Shipments and later fulfilments of backorders.
SELECT order_id, allocated_from_production_job_id AS job_id, qty, event_timestamp FROM stg_shipments
UNION ALL
SELECT order_id, allocated_from_production_job_id, qty_shipped, event_timestamp
FROM stg_backorder_fulfillments
