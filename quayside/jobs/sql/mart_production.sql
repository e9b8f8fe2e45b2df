SELECT j.job_id, j.product_id, name AS product_name,
       coalesce(done.status, begun.status, j.status) AS status, qty_per_job, qty_produced,
       begun.event_timestamp AS start_timestamp, done.event_timestamp AS completion_timestamp,
       production_duration_hours, new_qty_on_hand
FROM stg_production_jobs AS j
LEFT JOIN dim_products USING (product_id)
LEFT JOIN stg_production_starts AS begun USING (job_id)
LEFT JOIN stg_production_completions AS done USING (job_id)
QUALIFY count(*) OVER (PARTITION BY j.job_id) = 1
