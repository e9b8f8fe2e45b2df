SELECT record_no, part_id, name, category,
       try_cast(standard_cost::VARCHAR AS DECIMAL(10, 2)) AS standard_cost,
       unit_of_measure, valid_supplier_ids
FROM raw_parts AS r
WHERE part_id IS NOT NULL
  AND greatest(length(part_id) - 50, length(name) - 255, length(category) - 100,
               length(unit_of_measure) - 50) <= 0
  AND coalesce(abs(r.standard_cost), 0) < 99999999.995::DOUBLE
