WITH unpaid AS (
    SELECT *, amount::DECIMAL(18, 2) - amount_paid AS balance,
           coalesce((SELECT max(event_time)::DATE FROM fact_events) - due_date::DATE, 0) AS age
    FROM mart_sales_revenue
    WHERE amount > amount_paid
)
SELECT customer_id, currency, customer_name, count(*) AS open_invoices,
       sum(balance)::DECIMAL(22, 2) AS open_amount,
       sum(if(age <= 0, balance, 0))::DECIMAL(22, 2) AS not_due,
       sum(if(age BETWEEN 1 AND 30, balance, 0))::DECIMAL(22, 2) AS days_1_30,
       sum(if(age BETWEEN 31 AND 60, balance, 0))::DECIMAL(22, 2) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, balance, 0))::DECIMAL(22, 2) AS days_61_90,
       sum(if(age > 90, balance, 0))::DECIMAL(22, 2) AS days_over_90
FROM unpaid
GROUP BY ALL
