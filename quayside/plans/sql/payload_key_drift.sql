WITH totals AS (SELECT event_type, count(*) AS objects FROM object_events GROUP BY event_type)
SELECT event_type, name AS payload_key, count(*) AS events,
       count(*) - count(written) AS null_values, count(*) / objects AS share,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       CASE WHEN kind IS NULL THEN 'unknown' WHEN kind = 'ignored' THEN kind ELSE 'listed' END
           AS status
FROM payload_values JOIN totals USING (event_type)
GROUP BY event_type, name, kind, objects
