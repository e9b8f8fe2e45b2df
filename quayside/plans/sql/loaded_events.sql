-- The events behind the stored staging tables.
SELECT * FROM first_events
WHERE source_event_id IN (SELECT source_event_id FROM event_outcomes WHERE outcome = 'loaded')
