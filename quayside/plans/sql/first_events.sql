-- The sound events, less later ones for the same key.
SELECT * FROM sound_events
QUALIFY row_key IS NULL
     OR source_event_id = min(source_event_id) OVER (PARTITION BY table_name, row_key)
