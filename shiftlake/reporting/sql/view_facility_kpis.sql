SELECT provider_name, ccn, avg(bed_utilization_rate) AS avg_bed_utilization_rate,
       avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
       sum(total_nurse_hours) AS total_nurse_hours
FROM enriched GROUP BY ALL
