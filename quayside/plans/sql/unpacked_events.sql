-- The events behind the staging tables before references are checked.
SELECT * FROM first_events
WHERE CASE table_name
    WHEN 'stg_sop_snapshots' THEN NOT coalesce(field['product_id'] LIKE 'P-%', false)
    WHEN 'stg_payments' THEN field['invoice_id'] IN (
        SELECT row_key FROM first_events WHERE table_name = 'stg_invoices')
    ELSE true
END
