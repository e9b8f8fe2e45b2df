SELECT record_no, route_id, origin_facility_id, origin_location_code, destination_country,
       typical_distance_miles, typical_transit_days,
       try_cast(base_rate_per_mile::VARCHAR AS DECIMAL(10, 2)) AS base_rate_per_mile,
       list_name AS direction, destination_facility_id, destination_location_code
FROM raw_routes AS r
WHERE route_id IS NOT NULL
  AND list_name IN ('inbound', 'outbound')
  AND greatest(length(route_id), length(origin_location_code), length(destination_country),
               length(destination_location_code)) <= 100
  AND coalesce(abs(r.base_rate_per_mile), 0) < 99999999.995::DOUBLE
  AND (origin_facility_id IS NULL
       OR origin_facility_id IN (SELECT facility_id FROM sound_facilities))
  AND (destination_facility_id IS NULL
       OR destination_facility_id IN (SELECT facility_id FROM sound_facilities))
