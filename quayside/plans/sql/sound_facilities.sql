SELECT record_no, facility_id, facility_name, city, state, country, facility_type, region,
       location_code
FROM raw_facilities
WHERE facility_id IS NOT NULL
  AND coalesce(length(facility_name), 0) <= 255
  AND greatest(length(facility_id), length(city), length(state), length(country),
               length(facility_type), length(region), length(location_code)) <= 100
