SELECT year_month, avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
       avg(bed_utilization_rate) AS avg_bed_utilization_rate,
       sum(total_nurse_hours) AS total_nurse_hours, avg(mds_census) AS avg_mds_census
FROM fact GROUP BY ALL
