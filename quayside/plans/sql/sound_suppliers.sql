SELECT record_no, id AS supplier_id, name, country,
       try_cast(reliability_score::VARCHAR AS DECIMAL(3, 2)) AS reliability_score, risk_factor,
       try_cast(price_multiplier::VARCHAR AS DECIMAL(4, 2)) AS price_multiplier
FROM raw_suppliers AS r
WHERE id IS NOT NULL
  AND greatest(length(id) - 100, length(name) - 255, length(country) - 100,
               length(risk_factor) - 50) <= 0
  AND coalesce(abs(r.reliability_score), 0) < 9.995::DOUBLE
  AND coalesce(abs(r.price_multiplier), 0) < 99.995::DOUBLE
