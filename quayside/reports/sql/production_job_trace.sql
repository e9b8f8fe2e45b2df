WITH carriers AS (
    SELECT order_id, list(load_id ORDER BY load_id) AS load_ids FROM load_orders GROUP BY order_id
)
SELECT job_id, order_id, customer_id, coalesce(sum(d.qty), 0)::BIGINT AS qty,
       min(event_timestamp) AS first_dispatch, coalesce(any_value(load_ids), []) AS load_ids
FROM dispatches AS d LEFT JOIN stg_orders USING (order_id) LEFT JOIN carriers USING (order_id)
WHERE job_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY job_id, order_id, customer_id
