SELECT customer_segment, product_type, count(*) AS invoices,
       count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(22, 2) AS amount,
       sum(amount_paid)::DECIMAL(22, 2) AS amount_paid
FROM mart_sales_revenue
WHERE currency = 'USD' AND amount >= 500
GROUP BY ALL
