SELECT DISTINCT ON (route_id) * EXCLUDE (record_no) FROM sound_routes ORDER BY record_no
