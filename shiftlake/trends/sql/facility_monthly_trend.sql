WITH months AS (
    SELECT ccn, year_month, count(*) AS row_count, sum(total_nurse_hours) AS total_nurse_hours,
           avg(mds_census) AS avg_mds_census, avg(nurse_to_patient_ratio) AS avg_ratio
    FROM dated GROUP BY ALL)
SELECT m.*, p.avg_ratio AS previous_avg_ratio
FROM months m LEFT JOIN months p
    ON p.ccn = m.ccn
   AND (p.year_month || '-01')::DATE + INTERVAL 1 MONTH = (m.year_month || '-01')::DATE
