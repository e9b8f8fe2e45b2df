SELECT table_name, row_key AS key_value, count(*) AS occurrences, min(id) AS kept_id,
       max(id) AS last_id
FROM (SELECT table_name, row_key, source_event_id AS id FROM sound_events WHERE row_key IS NOT NULL
      UNION ALL SELECT * FROM master_keys)
GROUP BY ALL
HAVING count(*) > 1
