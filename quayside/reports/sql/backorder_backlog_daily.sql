WITH movements AS (
    SELECT product_id, backorder_timestamp::DATE AS backlog_day, qty_backordered FROM stg_backorders
    UNION ALL BY NAME
    SELECT b.product_id, event_timestamp::DATE AS backlog_day, qty_shipped
    FROM stg_backorder_fulfillments JOIN stg_backorders AS b USING (order_id)
),
calendar AS (
    SELECT product_id,
           unnest(generate_series(min(backlog_day), max(backlog_day), INTERVAL 1 DAY))::DATE
               AS backlog_day
    FROM movements
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
daily AS (
    SELECT product_id, backlog_day, coalesce(sum(qty_backordered), 0)::BIGINT AS added,
           coalesce(sum(qty_shipped), 0)::BIGINT AS cleared
    FROM calendar LEFT JOIN movements USING (product_id, backlog_day)
    GROUP BY ALL
)
SELECT *,
       sum(added - cleared) OVER (PARTITION BY product_id ORDER BY backlog_day)::BIGINT AS backlog
FROM daily
