SELECT record_no, product_id, name, type, key_features
FROM raw_products
WHERE product_id IS NOT NULL
  AND greatest(length(product_id) - 100, length(name) - 255, length(type) - 100) <= 0
