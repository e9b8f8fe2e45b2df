SELECT DISTINCT ON (product_id) * EXCLUDE (record_no) FROM sound_products ORDER BY record_no
