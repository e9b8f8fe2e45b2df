SELECT event_id, event_type, min(event_id) OVER copies AS first_event_id,
       row_number() OVER copies AS copy_no
FROM fact_events
WINDOW copies AS (PARTITION BY event_time, event_type, payload ORDER BY event_id)
QUALIFY copy_no > 1
