WITH entries AS (
    SELECT source_event_id, customer_id, currency, invoice_id, 'invoice' AS entry_type,
           invoice_timestamp AS entry_time, amount
    FROM stg_invoices
    UNION ALL
    SELECT p.source_event_id, customer_id, currency, invoice_id, 'payment',
           coalesce(paid_at, event_timestamp), -p.amount
    FROM stg_payments AS p JOIN stg_invoices USING (invoice_id)
)
SELECT *, (sum(amount) OVER (PARTITION BY customer_id, currency
                             ORDER BY entry_time, source_event_id))::DECIMAL(22, 2) AS balance
FROM entries
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
QUALIFY entry_time BETWEEN TIMESTAMP '2024-10-01 12:00:00' AND TIMESTAMP '2025-01-15 16:30:00'
