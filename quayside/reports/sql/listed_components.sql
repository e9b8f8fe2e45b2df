-- One row per entry of a bill of materials that has a part and a quantity.
SELECT product_id, component_id AS part_id, qty::BIGINT AS qty
FROM (SELECT product_id, unnest(section.components, recursive := true)
      FROM (SELECT product_id, unnest(bom) AS section FROM raw_bom))
WHERE component_id IS NOT NULL AND qty IS NOT NULL
