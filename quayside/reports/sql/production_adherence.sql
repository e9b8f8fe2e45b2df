WITH runs AS (
    SELECT *, (epoch_us(completion_timestamp) - epoch_us(start_timestamp)) / 3600e6 AS hours
    FROM mart_production
    WHERE completion_timestamp > start_timestamp
),
crowds AS (
    SELECT r.job_id, count(*) AS running
    FROM runs AS r
    JOIN runs AS other
      ON other.product_id IS NOT DISTINCT FROM r.product_id
     AND other.start_timestamp <= r.start_timestamp
     AND other.completion_timestamp > r.start_timestamp
    GROUP BY r.job_id
)
SELECT j.product_id, count(*) AS jobs, count(hours) AS runs,
       count(*) FILTER (hours > r.production_duration_hours) AS overruns,
       avg(hours) AS mean_run_hours,
       sum(r.qty_produced) FILTER (r.qty_per_job IS NOT NULL)
           / nullif(sum(r.qty_per_job) FILTER (r.qty_produced IS NOT NULL), 0) AS yield_rate,
       coalesce(max(running), 0) AS peak_running
FROM mart_production AS j LEFT JOIN runs AS r USING (job_id) LEFT JOIN crowds USING (job_id)
GROUP BY j.product_id
