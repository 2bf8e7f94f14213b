SELECT ccn, load_date, work_date, total_nurse_hours, mds_census, nurse_to_patient_ratio,
       year_month, provider_name, facility_state, certified_beds, bed_utilization_rate
FROM fact
