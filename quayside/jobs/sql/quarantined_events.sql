SELECT source_event_id, table_name, outcome,
       if(outcome = 'orphan', broken_column, NULL) AS broken_column
FROM event_outcomes
WHERE outcome <> 'loaded'
