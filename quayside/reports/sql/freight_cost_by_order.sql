WITH shares AS (
    SELECT o.order_id, distance_miles * (base_rate_per_mile * 100)::HUGEINT AS cents,
           count(*) OVER (PARTITION BY load_id) AS sharers,
           row_number() OVER (PARTITION BY load_id ORDER BY o.order_id) AS place
    FROM stg_loads JOIN dim_routes USING (route_id) JOIN load_orders AS o USING (load_id)
)
SELECT order_id, count(*) AS loads,
       (sum(cents // sharers + (place <= cents % sharers)::INTEGER)::DECIMAL(24, 0) * 0.01)
           ::DECIMAL(24, 2) AS freight_cost
FROM shares
WHERE cents >= 0
GROUP BY order_id
