SELECT DISTINCT ON (facility_id) * EXCLUDE (record_no) FROM sound_facilities ORDER BY record_no
