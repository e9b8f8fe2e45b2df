WITH lists AS (
    SELECT DISTINCT ON (part_id) part_id, valid_supplier_ids FROM sound_parts ORDER BY record_no
),
priced AS (
    SELECT *, median((unit_cost * 100)::BIGINT) OVER (PARTITION BY part_id) AS median_cents
    FROM stg_purchase_orders
    WHERE part_id IS NOT NULL
)
SELECT purchase_order_id, part_id, supplier_id, unit_cost, median_cents / 100 AS median_cost,
       coalesce(unit_cost * 100 > 2 * median_cents OR unit_cost * 200 < median_cents, false)
           AS price_outlier,
       coalesce(len(valid_supplier_ids) > 0 AND NOT list_contains(valid_supplier_ids, supplier_id),
                false) AS unapproved
FROM priced LEFT JOIN lists USING (part_id)
WHERE price_outlier OR unapproved
