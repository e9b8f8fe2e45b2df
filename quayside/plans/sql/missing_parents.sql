SELECT parent_table, missing_value, count(*) AS events, min(source_event_id) AS first_event_id,
       max(source_event_id) AS last_event_id, list_sort(list(DISTINCT table_name)) AS table_names
FROM check_references
GROUP BY parent_table, missing_value
