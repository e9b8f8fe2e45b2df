-- Step n holds the best chain of at most n links for every pair; it ends when nothing improves.
WITH RECURSIVE links AS (
    SELECT route_id, origin_facility_id AS origin, destination_facility_id AS destination,
           typical_transit_days AS days
    FROM dim_routes
    WHERE origin_facility_id <> destination_facility_id AND typical_transit_days >= 0
),
chains(step, origin, destination, best) AS (
    SELECT 1, origin, destination, min([days::BIGINT, 1]) FROM links GROUP BY origin, destination
    UNION ALL
    SELECT step + 1, origin, destination, min(best)
    FROM (SELECT * FROM chains
          UNION ALL
          SELECT step, c.origin, l.destination, [best[1] + days, best[2] + 1]
          FROM chains AS c JOIN links AS l ON l.origin = c.destination)
    WHERE origin <> destination AND (SELECT bool_or(best[2] = step) FROM chains)
    GROUP BY step, origin, destination
),
fastest AS (SELECT origin, destination, min(best) AS best FROM chains GROUP BY ALL)
SELECT origin AS origin_facility_id, destination AS destination_facility_id,
       best[1] AS transit_days, best[2]::INTEGER AS legs, min(days) AS direct_days,
       count(load_id) FILTER (days > best[1]) AS slower_loads
FROM fastest LEFT JOIN links USING (origin, destination) LEFT JOIN stg_loads USING (route_id)
GROUP BY ALL
