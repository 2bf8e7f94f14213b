SELECT ['state_month', 'state', 'month', 'total'][grouping(facility_state, year_month) + 1] AS grain,
       facility_state, year_month, count(*) AS row_count,
       avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
       avg(bed_utilization_rate) AS avg_bed_utilization_rate,
       sum(total_nurse_hours) AS total_nurse_hours, avg(mds_census) AS avg_mds_census
FROM enriched GROUP BY CUBE (facility_state, year_month) HAVING count(*) > 0
