-- The events without any fault, with their stored values by name.
WITH contents AS (
    SELECT event_id, max(value) FILTER (is_key) AS row_key,
           map_from_entries(list((name, value))) AS field
    FROM payload_values
    GROUP BY event_id
)
SELECT table_name, event_id AS source_event_id, event_time, row_key, field
FROM routable_events LEFT JOIN contents USING (event_id)
WHERE event_id NOT IN (SELECT source_event_id FROM check_types)
  AND event_id NOT IN (SELECT source_event_id FROM check_required)
