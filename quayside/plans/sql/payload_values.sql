-- One row per event and payload key: the text as written and, if it fits, the value to store.
WITH entries AS (
    SELECT event_id, event_time, event_type, entry.key AS name,
           arg_max_null(entry.value ->> '$', entry.id) AS written
    FROM object_events, json_each(payload) AS entry
    GROUP BY ALL
),
described AS (
    SELECT *,
           regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number,
           try_cast(kind[2:] AS INTEGER) AS size,
           '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}' AS uuid_pattern,
           regexp_extract(written, ':\d\d(?:\.\d+)?([+-]\d\d:\d\d)$', 1) AS zone
    FROM entries LEFT JOIN payload_fields USING (event_type, name)
)
SELECT * EXCLUDE (size, uuid_pattern, zone),
       CASE
           WHEN kind = 'json' THEN written
           WHEN kind = 'bool' AND written IN ('true', 'false') THEN written
           WHEN kind = 'stop' AND written IN ('Pickup', 'Delivery') THEN written[1]
           WHEN kind[1] = 's' AND length(written) <= size THEN written
           WHEN kind = 'uuid' AND regexp_full_match(written, uuid_pattern) THEN lower(written)
           WHEN kind = 'uuids' THEN if(
               regexp_full_match(
                   regexp_replace(written, '"' || uuid_pattern || '"', '#', 'g'), '\[(#(,#)*)?\]'),
               lower(written), NULL)
           WHEN kind = 'int' AND is_number
               THEN try_cast(try_cast(written AS DECIMAL(38, 0)) AS INTEGER)::VARCHAR
           WHEN kind[1] = 'd' AND is_number
                AND abs(try_cast(written AS DECIMAL(38, 2))) < power(10, size - 2)
               THEN try_cast(written AS DECIMAL(38, 2))::VARCHAR
           WHEN kind = 'date' AND regexp_full_match(written, '\d{4}-\d\d-\d\d')
               THEN try_cast(written AS DATE)::VARCHAR
           WHEN kind = 'ts' AND regexp_full_match(written,
                   '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
               THEN (try_cast(rtrim(written[:length(written) - length(zone)], 'Z') AS TIMESTAMP)
                     - try_cast(if(zone = '', '00:00', ltrim(zone, '+')) || ':00' AS INTERVAL)
                    )::VARCHAR
       END AS value,
       CASE
           WHEN kind IS NULL THEN 'unknown_key'
           WHEN kind = 'ignored' OR written IS NULL OR value IS NOT NULL THEN NULL
           WHEN kind[1] = 's' AND size IS NOT NULL THEN 'too_long'
           WHEN is_number AND (kind = 'int' OR size IS NOT NULL) THEN 'out_of_range'
           ELSE 'bad_value'
       END AS fault
FROM described
