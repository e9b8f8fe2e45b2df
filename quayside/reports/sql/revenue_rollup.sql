WITH totals AS (
    SELECT depth, currency,
           if(depth >= 1, date_trunc('month', invoice_date)::DATE, NULL) AS month_start,
           if(depth >= 2, customer_region, NULL) AS customer_region,
           if(depth >= 3, product_type, NULL) AS product_type, count(*) AS invoices,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount,
           sum(amount_paid)::DECIMAL(22, 2) AS amount_paid
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM mart_sales_revenue)
    GROUP BY ALL
)
SELECT t.*, earlier.amount AS previous_amount
FROM totals AS t
LEFT JOIN totals AS earlier
  ON earlier.depth = t.depth
 AND earlier.month_start + INTERVAL 1 MONTH = t.month_start
 AND earlier.currency IS NOT DISTINCT FROM t.currency
 AND earlier.customer_region IS NOT DISTINCT FROM t.customer_region
 AND earlier.product_type IS NOT DISTINCT FROM t.product_type
