-- What a staging run makes of each event. A lost parent takes its descendants with it.
WITH RECURSIVE present(parent_table, parent_key) AS (
    SELECT table_name, row_key FROM first_events
    UNION SELECT table_name, row_key FROM master_keys
),
broken AS (
    SELECT source_event_id, column_name
    FROM event_references ANTI JOIN present USING (parent_table, parent_key)
    UNION
    SELECT child.source_event_id, child.column_name
    FROM broken
    JOIN first_events AS parent USING (source_event_id)
    JOIN event_references AS child
      ON child.parent_table = parent.table_name AND child.parent_key = parent.row_key
),
breaks AS (SELECT source_event_id, list(column_name) AS columns FROM broken GROUP BY ALL)
SELECT e.event_id AS source_event_id, e.table_name,
       CASE
           WHEN e.event_id NOT IN (SELECT source_event_id FROM sound_events) THEN 'invalid'
           WHEN f.source_event_id IS NULL THEN 'duplicate'
           WHEN e.table_name = 'stg_sop_snapshots' AND field['product_id'] LIKE 'P-%'
               THEN 'filtered'
           WHEN list_contains(b.columns, 'invoice_id') THEN 'deferred'
           WHEN b.columns IS NOT NULL THEN 'orphan'
           ELSE 'loaded'
       END AS outcome,
       list_min(b.columns) AS broken_column
FROM routable_events AS e
LEFT JOIN first_events AS f ON f.source_event_id = e.event_id
LEFT JOIN breaks AS b ON b.source_event_id = e.event_id
