-- The true counts that approx_active_customers estimates.
WITH sightings AS (
    SELECT unnest([product_id, NULL]) AS product_id, customer_id,
           date_trunc('month', order_date)::DATE AS month_start
    FROM stg_orders AS o
    WHERE o.product_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT product_id, month_start, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       (SELECT count(DISTINCT recent.customer_id) FROM sightings AS recent
        WHERE recent.product_id IS NOT DISTINCT FROM s.product_id
          AND recent.month_start BETWEEN s.month_start - INTERVAL 2 MONTH AND s.month_start)
           AS customers_3m
FROM sightings AS s
GROUP BY product_id, month_start
