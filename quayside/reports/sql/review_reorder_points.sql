WITH lead_times AS (
    SELECT o.part_id, epoch_us(min(received_timestamp)) - epoch_us(o.event_timestamp) AS micros
    FROM stg_purchase_orders AS o JOIN stg_po_receipts USING (purchase_order_id)
    GROUP BY purchase_order_id, o.part_id, o.event_timestamp
),
reviewed AS (
    SELECT part_id, reorder_point,
           ((sum(micros) + count(*) * 86400000000 - 1) // (count(*) * 86400000000))::INT AS lead_days
    FROM dim_parts JOIN lead_times USING (part_id) WHERE micros > 0 GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE
               AS first_day,
           max(event_time)::DATE AS last_day
    FROM fact_events
),
daily AS (
    SELECT part_id, order_date::DATE AS day, sum(o.qty * c.qty) AS qty
    FROM stg_orders AS o JOIN listed_components AS c USING (product_id) GROUP BY ALL
),
stretches AS (
    SELECT r.part_id, coalesce(sum(qty), 0) AS demand
    FROM reviewed AS r
    JOIN calendar ON first_day + lead_days - 1 <= last_day
    LEFT JOIN daily AS d ON d.part_id = r.part_id AND day - first_day BETWEEN 0 AND lead_days - 1
    GROUP BY r.part_id, first_day
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY part_id ORDER BY demand)
              >= 95 * count(*) OVER (PARTITION BY part_id) AS is_enough
    FROM stretches
)
SELECT part_id, reorder_point, lead_days, count(demand)::INT AS windows,
       avg((demand <= reorder_point)::INT) AS service_level,
       (min(demand) FILTER (is_enough))::BIGINT AS suggested_reorder_point
FROM reviewed LEFT JOIN ranked USING (part_id)
GROUP BY ALL
