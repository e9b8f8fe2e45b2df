SELECT DISTINCT ON (supplier_id) * EXCLUDE (record_no) FROM sound_suppliers ORDER BY record_no
