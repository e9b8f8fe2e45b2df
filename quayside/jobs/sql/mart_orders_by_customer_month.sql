SELECT customer_id, company_name AS customer_name, region AS customer_region,
       year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       date_trunc('month', order_date)::DATE AS month_start, count(*)::INTEGER AS order_count,
       try_cast(coalesce(sum(qty), 0) AS INTEGER) AS total_qty,
       try_cast(coalesce(sum(line_total), 0) AS DECIMAL(14, 2)) AS total_amount
FROM stg_orders LEFT JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
HAVING total_qty IS NOT NULL AND total_amount IS NOT NULL
