-- The payload keys of each event type as name:kind. * marks the table's key and ! a required field.
WITH layouts(event_type, table_name, fields) AS (VALUES
    ('SalesOrderCreated', 'stg_orders',
     'order_id:uuid* customer_id:s100 product_id:s100 qty:int unit_price:d10 line_total:d12
      promo_id:uuid order_date:ignored'),
    ('BackorderCreated', 'stg_backorders',
     'order_id:uuid* customer_id:s100 product_id:s100 qty_backordered:int original_order_qty:int
      reason:s100 backorder_timestamp:ignored'),
    ('LoadCreated', 'stg_loads',
     'load_id:uuid* order_id:uuid order_ids:uuids customer_id:s100 route_id:s100 product_id:s100
      qty:int weight_lbs:d10 pieces:int load_status:s50 scheduled_pickup:ts scheduled_delivery:ts
      actual_delivery:ts created_at:ts distance_miles:int'),
    ('DeliveryEvent', 'stg_delivery_events',
     'event_id:uuid* load_id:uuid event_type:stop! facility_id:s100 scheduled_datetime:ts
      actual_datetime:ts detention_minutes:int on_time_flag:bool event_timestamp:ignored'),
    ('InvoiceCreated', 'stg_invoices',
     'invoice_id:uuid* order_id:uuid customer_id:s100 product_id:s100 qty:int amount:d12
      currency:s10 due_date:ts invoice_timestamp:ignored timestamp:ignored'),
    ('DemandForecastCreated', 'stg_demand_forecasts',
     'snapshot_date:date! product_id:s100 forecast_qty:d12 horizon_days:int forecast_date:date!
      event_timestamp:ignored'),
    ('ProductionJobCreated', 'stg_production_jobs',
     'job_id:uuid* product_id:s100 status:s50 production_duration_hours:int qty_per_job:int
      event_timestamp:ignored'),
    ('PurchaseOrderCreated', 'stg_purchase_orders',
     'purchase_order_id:uuid* part_id:s50 qty:int supplier_id:s100 supplier_country:s100
      lead_time_hours:int eta:ts is_reorder:bool unit_cost:d12 total_cost:d14 base_cost:d12
      event_timestamp:ignored cost_variance_pct:ignored supplier_reliability:ignored
      effective_reliability:ignored seasonal_lead_time_mult:ignored
      seasonal_reliability_mult:ignored'),
    ('PurchaseOrderReceived', 'stg_po_receipts',
     'purchase_order_id:uuid! part_id:s50! qty_ordered:int! qty_received:int! qty_rejected:int
      supplier_id:s100! was_partial_shipment:bool new_qty_on_hand:int! projected_eta:ts
      actual_receipt_time:ts received_timestamp:ignored'),
    ('BackorderFulfilled', 'stg_backorder_fulfillments',
     'order_id:uuid customer_id:s100 product_id:s100 qty_shipped:int qty_still_pending:int
      original_order_qty:int remaining_stock:int allocation_source:s100 unit_price:d12 amount:d12
      allocated_from_production_job_id:uuid event_timestamp:ignored'),
    ('ShipmentCreated', 'stg_shipments',
     'order_id:uuid customer_id:s100 product_id:s100 qty:int qty_ordered:int fulfillment_type:s100
      remaining_stock:int allocation_source:s100 unit_price:d12 amount:d12
      allocated_from_production_job_id:uuid event_timestamp:ignored'),
    ('MaterialRequirementsCreated', 'stg_material_requirements',
     'order_id:uuid product_id:s100 source:s100 required_by_date:date requirements:json
      event_timestamp:ignored'),
    ('ProductionStarted', 'stg_production_starts',
     'job_id:uuid product_id:s100 status:s50 expected_completion:ts event_timestamp:ignored'),
    ('ProductionCompleted', 'stg_production_completions',
     'job_id:uuid product_id:s100 status:s50 qty_produced:int new_qty_on_hand:int
      event_timestamp:ignored'),
    ('SOPSnapshotCreated', 'stg_sop_snapshots',
     'plan_date:date! scenario:s100 product_id:s100 demand_forecast_qty:d12 supply_plan_qty:d12
      inventory_plan_qty:d12 event_timestamp:ignored'),
    ('PaymentReceived', 'stg_payments',
     'invoice_id:uuid! order_id:uuid amount:d12 paid_at:ts on_time:bool event_timestamp:ignored'),
    ('ReorderTriggered', 'stg_reorders',
     'part_id:s50! qty_on_hand:int! reorder_point:int! net_position:int! order_qty:int!
      event_timestamp:ignored')
),
entries AS (
    SELECT event_type, table_name,
           unnest(regexp_split_to_array(fields || ' source_event_id:ignored', '\s+')) AS entry
    FROM layouts
)
SELECT event_type, table_name,
       split_part(entry, ':', 1) AS name,
       rtrim(split_part(entry, ':', 2), '*!') AS kind,
       entry LIKE '%*' AS is_key,
       entry LIKE '%*' OR entry LIKE '%!' AS is_required,
       nullif(CASE name
           WHEN 'order_id' THEN 'stg_orders'
           WHEN 'load_id' THEN 'stg_loads'
           WHEN 'invoice_id' THEN 'stg_invoices'
           WHEN 'purchase_order_id' THEN 'stg_purchase_orders'
           WHEN 'job_id' THEN 'stg_production_jobs'
           WHEN 'allocated_from_production_job_id' THEN 'stg_production_jobs'
           WHEN 'customer_id' THEN 'dim_customers'
           WHEN 'product_id' THEN 'dim_products'
           WHEN 'part_id' THEN 'dim_parts'
           WHEN 'route_id' THEN 'dim_routes'
           WHEN 'facility_id' THEN 'dim_facilities'
           WHEN 'supplier_id' THEN if(table_name = 'stg_purchase_orders', 'dim_suppliers', NULL)
       END, table_name) AS parent_table
FROM entries
