WITH in_force AS (
    SELECT l.as_of, s.*
    FROM (SELECT DISTINCT load_date AS as_of FROM staffing) l JOIN dated s ON s.load_date <= l.as_of
    QUALIFY s.load_date = max(s.load_date) OVER (PARTITION BY as_of, ccn, work_date))
SELECT as_of, year_month, count(DISTINCT (ccn, work_date)) AS facility_days,
       sum(total_nurse_hours) AS total_nurse_hours, avg(nurse_to_patient_ratio) AS avg_ratio
FROM in_force GROUP BY ALL
