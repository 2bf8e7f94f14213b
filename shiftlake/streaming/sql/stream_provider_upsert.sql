SELECT ccn, provider_name, facility_state, certified_beds, load_date, first_load_date
FROM current_register
