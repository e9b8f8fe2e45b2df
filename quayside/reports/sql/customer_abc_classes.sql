WITH revenues AS (
    SELECT customer_id, sum(line_total)::DECIMAL(22, 2) AS revenue
    FROM stg_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS everything
    FROM revenues
    WINDOW best AS (ORDER BY revenue DESC, customer_id)
)
SELECT customer_id, revenue, revenue_rank, so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
