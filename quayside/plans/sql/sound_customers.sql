SELECT record_no, customer_id, company_name, segment, region, country, street, city, state,
       postal_code, destination_facility_id, delivery_location_code, contract_priority
FROM raw_customers
WHERE customer_id IS NOT NULL
  AND greatest(length(company_name), length(street), 0) <= 255
  AND greatest(length(postal_code), length(contract_priority), 0) <= 50
  AND greatest(length(customer_id), length(segment), length(region), length(country), length(city),
               length(state), length(destination_facility_id),
               length(delivery_location_code)) <= 100
