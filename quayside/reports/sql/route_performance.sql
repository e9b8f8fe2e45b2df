WITH waits AS (
    SELECT load_id, sum(detention_minutes) AS minutes FROM stg_delivery_events GROUP BY load_id
)
SELECT route_id, date_trunc('month', scheduled_delivery)::DATE AS month_start, count(*) AS loads,
       count(d.load_id) AS delivered, avg(on_time_flag::INTEGER) AS on_time_rate,
       median((epoch_us(actual_datetime) - epoch_us(scheduled_delivery)) / 3600e6)
           AS median_delay_hours,
       coalesce(sum(minutes), 0)::BIGINT AS detention_minutes
FROM stg_loads LEFT JOIN load_deliveries AS d USING (load_id) LEFT JOIN waits USING (load_id)
GROUP BY ALL
