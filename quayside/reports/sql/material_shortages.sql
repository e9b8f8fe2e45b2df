WITH elements AS (
    SELECT order_id, required_by_date,
           unnest(CASE WHEN NOT json_valid(requirements) THEN NULL
                       WHEN json_type(requirements) = 'OBJECT' THEN [requirements::JSON]
                       ELSE json_extract(requirements, '$[*]') END) AS element
    FROM stg_material_requirements
    WHERE required_by_date IS NOT NULL
),
wanted AS (
    SELECT order_id, required_by_date, element ->> 'part_id' AS part_id,
           try_cast(try_cast(element ->> 'qty' AS DECIMAL(38, 0)) AS INTEGER) AS qty
    FROM elements
    WHERE regexp_full_match(element ->> 'qty', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
),
needs AS (
    SELECT part_id, required_by_date, sum(qty)::BIGINT AS required_qty,
           count(DISTINCT order_id) AS orders
    FROM wanted
    WHERE part_id IS NOT NULL AND qty IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (n.part_id, required_by_date) n.*, qty_on_hand,
       if(qty_on_hand IS NULL, NULL, greatest(required_qty - qty_on_hand, 0)) AS shortage
FROM needs AS n
LEFT JOIN stock_readings AS r ON r.part_id = n.part_id AND reported_at < required_by_date
ORDER BY reported_at DESC, source_event_id DESC
