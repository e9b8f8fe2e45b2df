SELECT DISTINCT ON (customer_id) * EXCLUDE (record_no) FROM sound_customers ORDER BY record_no
