SELECT 'v_fact_staffing_enriched' AS view_name,
       ['ccn', 'work_date', 'year_month', 'provider_name', 'facility_state', 'certified_beds',
        'mds_census', 'hrs_rn', 'hrs_lpn', 'hrs_cna', 'total_nurse_hours',
        'nurse_to_patient_ratio', 'bed_utilization_rate'] AS column_names,
       count(*) AS row_count, sum(total_nurse_hours) AS total_nurse_hours
FROM fact
UNION ALL
SELECT 'v_monthly_staffing_kpis',
       ['year_month', 'avg_nurse_to_patient_ratio', 'avg_bed_utilization_rate',
        'total_nurse_hours', 'avg_mds_census'],
       count(DISTINCT [year_month]), sum(total_nurse_hours)
FROM fact
UNION ALL
SELECT 'v_top_facilities_utilization',
       ['provider_name', 'ccn', 'avg_bed_utilization_rate', 'avg_nurse_to_patient_ratio',
        'total_nurse_hours'],
       count(DISTINCT [ccn]), sum(total_nurse_hours)
FROM fact
