WITH latest AS (
    SELECT DISTINCT * FROM dated
    QUALIFY load_date = max(load_date) OVER (PARTITION BY ccn, work_date))
SELECT s.ccn, s.load_date, work_date, total_nurse_hours, mds_census, nurse_to_patient_ratio,
       year_month, provider_name, facility_state, certified_beds,
       CASE WHEN beds > 0 THEN mds_census / beds END AS bed_utilization_rate
FROM latest s LEFT JOIN current_register r ON r.ccn = s.ccn
