SELECT coalesce(table_name, 'unrouted') AS destination,
       date_trunc('month', e.event_time)::DATE AS month_start, count(*) AS events,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM fact_events AS e LEFT JOIN routable_events USING (event_id)
GROUP BY ALL
