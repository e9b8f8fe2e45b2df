SELECT DISTINCT ON (part_id) part_id, name, category, standard_cost, unit_of_measure,
       coalesce(reorder_point, 0) AS reorder_point, coalesce(safety_stock, 0) AS safety_stock
FROM sound_parts LEFT JOIN raw_inventory ON item_id = part_id
ORDER BY record_no
