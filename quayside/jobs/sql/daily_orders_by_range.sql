WITH ranges(range_name, first_day, last_day) AS (VALUES
    ('closed', DATE '2024-11-15', DATE '2025-01-15'),
    ('open', DATE '2025-01-01', make_timestamp(epoch_us(now()))::DATE)
)
SELECT range_name, order_date::DATE AS order_day, count(*) AS orders,
       coalesce(sum(qty), 0)::BIGINT AS total_qty,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS total_amount
FROM stg_orders JOIN ranges ON order_date::DATE BETWEEN first_day AND last_day
GROUP BY ALL
