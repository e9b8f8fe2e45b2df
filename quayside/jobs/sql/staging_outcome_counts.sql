SELECT table_name, count(outcome) AS events,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'deferred') AS deferred,
       count(*) FILTER (outcome = 'orphan') AS orphan
FROM (SELECT DISTINCT table_name FROM payload_fields) LEFT JOIN event_outcomes USING (table_name)
GROUP BY table_name
