SELECT year_month, count(*) AS row_count, sum(total_nurse_hours) AS total_nurse_hours,
       avg(mds_census) AS avg_mds_census, avg(nurse_to_patient_ratio) AS avg_ratio,
       max(load_date) AS last_load_date
FROM staffing GROUP BY ALL
